"""Deduplicate readings by entity and timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from windrow.feed import DATE_COL, HOURLY_FEED, SOURCE_COL, Feed
from windrow.operators.ranking import first_per_key


def keep_best(
    readings: DataFrame,
    feed: Feed = HOURLY_FEED,
    tie_breakers: Sequence[str] | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Deduplicate by entity and timestamp, keeping the reading with the fewest null measures.

    Ties are resolved by `tie_breakers`, which default to the source file, a digest of the values
    and finally the raw text. This ordering depends only on row contents, so the result is the same
    however the input is ordered, duplicated or batched. Set `gathered` when the readings are
    already partitioned with their date in the key, to avoid another shuffle.
    """
    key_cols = [DATE_COL, *feed.key] if gathered else feed.key
    return first_per_key(readings, key_cols, dedupe_order(feed, tie_breakers))


def dedupe_order(
    feed: Feed = HOURLY_FEED, tie_breakers: Sequence[str] | None = None
) -> list[str]:
    """Return the sort order used by `keep_best`, as SQL expressions."""
    return [null_measure_count(feed), *(tie_breakers or _default_tie_breakers(feed))]


def nullify_redundant_text(readings: DataFrame, feed: Feed = HOURLY_FEED) -> DataFrame:
    """Null out the `raw_` columns of complete readings to reduce the shuffle size in `keep_best`.

    For these readings the raw text only breaks ties between different representations of equal
    values, so no value or flag changes.
    """
    is_incomplete = f"{null_measure_count(feed)} > 0"
    return readings.withColumns(
        {m.raw: expr(f"if({is_incomplete}, {m.raw}, NULL)") for m in feed.measures}
    )


def null_measure_count(feed: Feed = HOURLY_FEED) -> str:
    """Return a SQL expression counting null measures. NaN and out-of-range values are non-null."""
    return " + ".join(f"int({name} IS NULL)" for name in feed.names)


def value_tie_breakers(feed: Feed = HOURLY_FEED) -> list[str]:
    """Return the default tie breakers without the raw text; they pick the same values and file."""
    # Digest input: the parsed measures and source file joined by '|', with nulls as '<null>'.
    digest_inputs = ", ".join(
        f"nvl(string({name}), '<null>')" for name in (*feed.names, SOURCE_COL)
    )
    digest = f"unhex(sha2(concat_ws('|', {digest_inputs}), 256))"
    return [f"{SOURCE_COL} IS NULL", SOURCE_COL, digest]


def _default_tie_breakers(feed: Feed) -> list[str]:
    return [*value_tie_breakers(feed), *(measure.raw for measure in feed.measures)]
