"""Test chat window token budgets and exactly-once coverage of turns and loss targets.

All conversations are synthetic.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, length, lit

from tests.llm.corpus import plan
from tests.samples import create_df
from windrow.llm import chat
from windrow.llm.chat import (
    escape,
    format_windows,
    extract_loss_texts,
    parse_turns,
    unescape,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, tokens string"
TEXT_FRAGMENTS = [
    "<",
    "|",
    "\\",
    "[",
    "s>",
    "/",
    "INST]",
    "<|end|>",
    "<|turn|>",
    "<|text|>",
    "\n",
    "🙂",
    "a",
]


def generate_random_text(rng, n_fragments):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=n_fragments))


def collect_parsed_windows(windows):
    turns = parse_turns(col("text"))
    loss = extract_loss_texts(col("text"), col("loss_spans"))
    return (
        windows.withColumns({"turns": turns, "loss": loss})
        .orderBy("first_turn")
        .collect()
    )


def count_tokens(turns):
    return sum(len(text) + 4 for _, text in turns)


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    rng = random.Random(0)
    texts = create_df(
        spark, "text string", [(generate_random_text(rng, 8),) for _ in range(3000)]
    )
    escaped = texts.withColumn("escaped", escape(col("text")))
    assert escaped.filter(unescape(col("escaped")) != col("text")).isEmpty()
    assert escaped.filter(col("escaped").rlike(r"<\||</?s>|\[/?INST\]")).isEmpty()
    safe_text = r"if a < b[0]: print('<p>\n')"
    assert spark.range(1).select(escape(lit(safe_text))).first()[0] == safe_text


@pytest.mark.parametrize(
    ("history", "in_one_place"), [(0, 4096), (60, 4096), (60, 250)]
)
def test_windows_cover_all_turns_and_respect_token_budgets(
    spark, monkeypatch, history, in_one_place
):
    monkeypatch.setattr(chat, "_TURNS_IN_ONE_PLACE", in_one_place)
    rng = random.Random(history)
    budget = 200
    conversations = {}
    for conv_id in range(40):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * rng.choice(
            [0, 1, 5, 150]
        )
        sizes = [
            rng.choice([0, 2, 5, 8] + [25, 90] * (role != "system")) for role in roles
        ]
        conversations[conv_id] = [
            (role, generate_random_text(rng, size)) for role, size in zip(roles, sizes)
        ]
    rows = [
        (c, 100 * n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    turns = create_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
    windows = collect_parsed_windows(
        format_windows(turns, budget, history, tokens=length("text"))
    )

    for conv_id, turns in conversations.items():
        system_turns, offset = turns[: conv_id % 2], 0
        for window in (window for window in windows if window.conv_id == conv_id):
            repeated_turns, new_turns = (
                window.turns[: window.n_repeated],
                window.turns[window.n_repeated :],
            )
            assert (
                window.first_turn == offset
                and new_turns == turns[offset : offset + len(new_turns)] != []
            )
            assert window.loss == [
                text for role, text in new_turns if role == "assistant"
            ]
            assert window.n_tokens == count_tokens(window.turns)
            assert window.over_budget == (window.n_tokens > budget)
            assert not window.over_budget or len(window.turns) == len(system_turns) + 1

            history_turns = turns[len(system_turns) : offset]
            while history_turns and count_tokens(history_turns) > min(
                history, budget - count_tokens(system_turns + new_turns)
            ):
                history_turns = history_turns[1:]
            assert repeated_turns == (system_turns + history_turns if offset else [])
            offset += len(new_turns)
        assert offset == len(turns)


@pytest.mark.parametrize("in_one_place", [4096, 2])
def test_handles_nulls_duplicates_oversized_system_turn_and_empty_input(
    spark, monkeypatch, in_one_place
):
    monkeypatch.setattr(chat, "_TURNS_IN_ONE_PLACE", in_one_place)
    rows = [
        (None, None, "assistant", "last"),
        (None, 0, None, None),
        *[(None, 1, "user", "q")] * 2,
    ]
    (window,) = collect_parsed_windows(
        format_windows(create_df(spark, TURNS_SCHEMA, rows))
    )
    assert window.turns == [
        ("", ""),
        ("user", "q"),
        ("user", "q"),
        ("assistant", "last"),
    ]

    rows = [
        (1, 0, "system", "rule " * 50_000),
        (1, 1, "user", "q"),
        (1, 2, "assistant", "a"),
    ]
    (window,) = collect_parsed_windows(
        format_windows(create_df(spark, TURNS_SCHEMA, rows))
    )
    assert (window.over_budget, len(window.turns), window.loss) == (True, 3, ["a"])
    assert format_windows(create_df(spark, TURNS_SCHEMA, [])).isEmpty()


def test_short_conversations_use_one_shuffle_and_no_python_udfs(spark):
    physical_plan = plan(
        format_windows(
            create_df(spark, TURNS_SCHEMA, [(1, 0, "system", "s"), (1, 1, "user", "q")])
        )
    )
    assert "Python" not in physical_plan and "Arrow" not in physical_plan
    assert physical_plan.count("Exchange") == 1
