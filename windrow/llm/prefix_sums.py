"""Running totals over arbitrarily large groups, using only the DataFrame API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull

from windrow.runtime import materialize_lookup


def prefix_sums(
    rows: DataFrame,
    group: Column,
    block: Column,
    order: Sequence[Column | str],
    /,
    **measures: Column,
) -> DataFrame:
    """Add each measure's per-group exclusive prefix sum `<name>_before` and total `<name>_total`.

    A window over a whole group would sort it in one task. Instead, `block` splits each group into
    contiguous ranges and must be non-decreasing in `order`. Blocks are sorted separately, and the
    group window sees one aggregated row per block. Null groups and blocks are ordinary keys.
    """
    keyed_df = rows.withColumn(
        "_block", struct(group.alias("group"), block.alias("number"))
    )
    block_sums_df = keyed_df.groupBy("_block").agg(
        *(F.sum(v).alias(name) for name, v in measures.items())
    )

    group_window = Window.partitionBy("_block.group").orderBy("_block.number")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = block_sums_df.select(
        "_block",
        *(
            zeroifnull(F.sum(name).over(preceding_blocks)).alias(f"_{name}")
            for name in measures
        ),
        *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in measures),
    )

    block_window = Window.partitionBy("_block").orderBy(*order)
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = {
        f"{name}_before": col(f"_{name}")
        + zeroifnull(F.sum(measure).over(preceding_rows))
        for name, measure in measures.items()
    }
    temp_cols = ["_block", *(f"_{name}" for name in measures)]
    return (
        keyed_df.join(materialize_lookup(offsets_df), "_block")
        .withColumns(prefix_cols)
        .drop(*temp_cols)
    )
