"""Format conversations as training windows within a token budget, using only DataFrame functions.

Each turn is rendered as `<|turn|>role<|text|>text<|end|>`.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    first,
    flatten,
    get,
    greatest,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from windrow.llm.prefix_sums import prefix_sums
from windrow.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    force_shuffle_join,
)

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"

# Per-turn token overhead: three markers and the role.
_TOKENS_PER_TURN = 4

# Matches the first character of a control token (`<|`, `<s>`, `</s>`, `[INST]` or `[/INST]`),
# even if backslashes already follow that character.
_CONTROL_TOKEN_PATTERN = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"

# One token in the default estimate: up to six letters or digits, or any other non-space character.
_TOKEN_PATTERN = r"[\p{L}\p{N}]{1,6}|\S"

# Conversations with more turns have their prefix sums computed in blocks of this many turn numbers.
_TURNS_IN_ONE_PLACE = 4096


def escape(text: Column) -> Column:
    """Escape each control token by inserting a backslash after its first character.

    Already escaped tokens get another backslash, so `unescape` is exact. Other text is unchanged.
    """
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by `escape`."""
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    tokens: Column | None = None,
) -> DataFrame:
    """Split conversations (`conv_id`, `turn`, `role`, `text`) into windows of complete turns.

    Every turn is new in exactly one window. As context for its new turns, a window repeats the
    initial system turn, if any, and as many preceding turns as fit both the `history` and `budget`
    token limits. The loss mask covers only new assistant text. `tokens` is the token count of a
    row's text; by default it is estimated from words and punctuation.

    Returns one row per window: `conv_id`, `first_turn` (zero-based index of its first new turn),
    `n_repeated` (number of context turns), `n_tokens`, `over_budget`, `text`, and `loss_spans`,
    each a zero-based `start` and a `length` in code points. Nothing is truncated: a window is
    `over_budget` if its only new turn does not fit alongside the system turn, or the system turn
    takes more than half of it.

    Null texts and roles are treated as empty. Rows are ordered by turn (nulls last), role and text.
    Duplicate rows count as separate turns, and a null `conv_id` is treated as a regular key. Other
    columns are ignored. Long conversations are partitioned across tasks by turn number.
    """
    if not 0 <= history < budget // 2:
        raise ValueError("history must be at least 0 and less than half of the budget")
    rendered_df = _render_turns(turns, tokens)
    long_counts_df = (
        turns.groupBy("conv_id").count().filter(col("count") > _TURNS_IN_ONE_PLACE)
    )
    long_ids_df, metrics = materialize_with_metrics(
        long_counts_df.selectExpr("conv_id AS long_id"), count="count(*)"
    )
    if metrics["count"]:
        long_ids_df = broadcast_if_small(long_ids_df, metrics["count"])
        is_long = col("conv_id").eqNullSafe(col("long_id"))
        short_df, long_df = (
            rendered_df.join(long_ids_df, is_long, how) for how in ("anti", "semi")
        )
        offset_dfs = [_with_offsets_short(short_df), _with_offsets_long(long_df)]
    else:
        offset_dfs = [_with_offsets_short(rendered_df)]
    window_dfs = (
        _windows(_group_turns_by_stride(df, budget, history), budget, history)
        for df in offset_dfs
    )
    return reduce(DataFrame.union, window_dfs)


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of unescaped (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, TEXT, 1), TURN, -1)
        body = substring_index(turn, TEXT, -1)
        return struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, re.escape(END)), ""), parse_turn)


def extract_loss_texts(text: Column, spans: Column) -> Column:
    """Return the unescaped text of each loss mask span."""
    return transform(
        spans, lambda span: unescape(text.substr(span.start + 1, span.length))
    )


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Rebuild each conversation from its windows and compute checksums to compare with the source.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over role, newline, text, newline for each turn),
    `loss_chars` and `loss_sha256` (over all text in the loss spans) and `formatted_chars`. Each
    checksum needs its full input, so unlike formatting this collects a conversation into one row.
    """
    turns = parse_turns(col("text"))
    new_turns = F.filter(turns, lambda _, index: index >= col("n_repeated"))
    lines = transform(
        new_turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss_text = array_join(extract_loss_texts(col("text"), col("loss_spans")), "")
    window_struct = struct("first_turn", lines.alias("lines"), loss_text.alias("loss"))
    conversations_df = windows_df.groupBy("conv_id").agg(
        sort_array(collect_list(window_struct)).alias("pieces"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    all_lines = flatten("pieces.lines")
    all_loss_text = array_join("pieces.loss", "")
    return conversations_df.select(
        "conv_id",
        size(all_lines).cast("long").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        length(all_loss_text).cast("long").alias("loss_chars"),
        sha2(all_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _render_turns(turns: DataFrame, tokens: Column | None) -> DataFrame:
    if tokens is None:
        tokens = regexp_count(escape(col("text")), lit(_TOKEN_PATTERN))
    normalized_df = turns.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("body"),
        (greatest(tokens, lit(0)).cast("long") + _TOKENS_PER_TURN).alias("tokens"),
    )
    return normalized_df.withColumn("chars", length(_format_turn()))


def _format_turn() -> Column:
    role = escape(col("role"))
    body = escape(col("body"))
    return concat(lit(TURN), role, lit(TEXT), body, lit(END))


def _turn_sort_keys() -> list[Column]:
    return [isnull("turn"), col("turn"), col("role"), col("body")]


def _turn_size_columns() -> dict[str, Column]:
    return {"turns": lit(1), "tokens": col("tokens"), "chars": col("chars")}


def _with_offsets_short(rendered_df: DataFrame) -> DataFrame:
    """Add each turn's exclusive prefix sums and its conversation's `system` and `system_tokens`.

    Requires one shuffle on `conv_id`, whose partitioning is reused by all later steps.
    """
    window_spec = Window.partitionBy("conv_id").orderBy(*_turn_sort_keys())
    window_spec = window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset_cols = {
        f"{name}_before": F.sum(n).over(window_spec) - n
        for name, n in _turn_size_columns().items()
    }
    system_cols = {
        name: first(when(col("role") == "system", value)).over(window_spec)
        for name, value in {
            "system": _format_turn(),
            "system_tokens": col("tokens"),
        }.items()
    }
    return rendered_df.withColumns(offset_cols | system_cols)


def _with_offsets_long(rendered_df: DataFrame) -> DataFrame:
    """Like `_with_offsets_short`, but uses extra shuffles to split conversations across tasks."""
    block_id = coalesce(expr(f"turn DIV {_TURNS_IN_ONE_PLACE}"), lit(2**63 - 1))
    offsets_df = prefix_sums(
        rendered_df, col("conv_id"), block_id, _turn_sort_keys(), **_turn_size_columns()
    )
    first_turn = F.min(struct(*_turn_sort_keys(), "tokens")).alias("first")
    first_turns_df = rendered_df.groupBy(col("conv_id").alias("opened_id")).agg(
        first_turn
    )
    system_df = first_turns_df.select("opened_id", "first.*").filter(
        col("role") == "system"
    )
    system_df = system_df.select(
        "opened_id",
        _format_turn().alias("system"),
        col("tokens").alias("system_tokens"),
    )
    join_condition = col("conv_id").eqNullSafe(col("opened_id"))
    return offsets_df.join(
        force_shuffle_join(materialize(system_df)), join_condition, "left"
    )


def _group_turns_by_stride(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Group the turns that start within each token stride or up to `history` tokens before it."""
    system_tokens = zeroifnull("system_tokens")
    available_tokens = greatest(budget - system_tokens, lit(budget // 2))
    is_system = col("system").isNotNull() & (col("turns_before") == 0)
    target_chars = length(escape(col("body")))
    # Token offsets start at the end of the system turn, so it does not count against `room`.
    offsets_df = turns.withColumns(
        {
            "room": available_tokens,
            "start": greatest(col("tokens_before") - system_tokens, lit(0)),
            "stop": col("tokens_before") + col("tokens") - system_tokens,
        }
    )
    turn_struct = struct(
        col("turns_before").alias("place"),
        "start",
        "stop",
        is_system.alias("is_system"),
        col("chars_before").alias("first_char"),
        (col("chars_before") + col("chars") - len(END) - target_chars).alias(
            "target_start"
        ),
        when(col("role") == "assistant", target_chars).alias("target_chars"),
        _format_turn().alias("written"),
    )
    stride = f"(room - {history})"
    stride_indices = expr(
        f"sequence(start DIV {stride}, (start + {history}) DIV {stride})"
    )
    return (
        offsets_df.withColumn("number", explode(stride_indices))
        .groupBy("conv_id", expr(f"number * {stride} AS cell_start"), "room")
        .agg(
            sort_array(collect_list(turn_struct)).alias("turns"),
            any_value("system").alias("system"),
            any_value(system_tokens).alias("system_tokens"),
        )
    )


def _windows(strides_df: DataFrame, budget: int, history: int) -> DataFrame:
    """Build a window from each stride's new turns; a last turn that overflows gets its own."""
    turns = col("turns")
    available_tokens = col("room")
    stride_start = col("cell_start")
    stride_turns = F.filter(turns, lambda turn: turn.start >= stride_start)
    non_system_turns = F.filter("own", lambda turn: ~turn.is_system)
    max_stop = greatest(
        get("own", 0).start + available_tokens, get(non_system_turns, 0).stop
    )
    turn_groups = array(
        F.filter("own", lambda turn: turn.stop <= col("limit")),
        F.filter("own", lambda turn: turn.stop > col("limit")),
    )
    split_df = strides_df.withColumn("own", stride_turns).withColumn("limit", max_stop)
    split_df = split_df.withColumn(
        "new", explode(F.filter(turn_groups, lambda group: size(group) > 0))
    )

    first_turn = get("new", 0)
    stop = element_at("new", -1).stop
    context_start = greatest(first_turn.start - history, stop - available_tokens)
    context_turns = F.filter(
        turns,
        lambda turn: (turn.place < first_turn.place)
        & (turn.start >= context_start)
        & ~turn.is_system,
    )
    windows_df = split_df.withColumns(
        {
            "shown": concat(context_turns, "new"),
            "prefix": when(first_turn.place > 0, col("system")),
        }
    )

    char_offset = zeroifnull(length("prefix")) - get("shown", 0).first_char
    loss_spans = transform(
        F.filter("new", lambda turn: turn.target_chars.isNotNull()),
        lambda turn: struct(
            (turn.target_start + char_offset).cast("int").alias("start"),
            turn.target_chars.alias("length"),
        ),
    )
    n_tokens = col("system_tokens") + stop - get("shown", 0).start
    n_repeated = size("shown") - size("new") + col("prefix").isNotNull().cast("int")
    return windows_df.select(
        "conv_id",
        first_turn.place.alias("first_turn"),
        n_repeated.alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        concat_ws("", "prefix", "shown.written").alias("text"),
        loss_spans.alias("loss_spans"),
    )
