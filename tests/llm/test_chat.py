"""Test chat windows against a greedy packing reference and verify that they round-trip."""

import hashlib
import random
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from effectframe.llm.chat import (
    escape,
    format_chats,
    extract_loss_texts,
    parse_turns,
    unescape,
)
from effectframe.llm.queries import conversation_digests
from effectframe.llm.tables import read
from tests.llm.corpus import assert_no_python_udfs, table, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_pack(turns, budget, history_turns, history_tokens):
    """Return the repeated and new turn indices for each window of a conversation. Each character is one token."""
    n_tokens = [len(f"<turn>{role}<text>{text}</turn>\n") for role, text in turns]
    n_system = int(turns[0][0] == "system")
    start = 0
    windows = []
    while start < len(turns):
        pinned = list(range(min(n_system, start)))
        history, new = list(range(max(start - history_turns, n_system), start)), [start]
        while history and (
            sum(n_tokens[i] for i in history) > history_tokens
            or sum(n_tokens[i] for i in pinned + history + new) > budget
        ):
            history.pop(0)
        while (next_index := new[-1] + 1) < len(turns):
            if (
                sum(n_tokens[i] for i in pinned + history + new) + n_tokens[next_index]
                > budget
            ):
                break
            new.append(next_index)
        windows.append((pinned + history, new))
        start = new[-1] + 1
    return windows


def assistant_texts(turns):
    return [text for role, text in turns if role == "assistant"]


def reference_digests(rows):
    sorted_rows = sorted(
        (str(conv), turn is None, turn or 0, role or "", text or "")
        for conv, turn, role, text in rows
    )
    digests = {}
    for conv_id, turns in groupby(sorted_rows, lambda row: row[0]):
        turns = [row[-2:] for row in turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(assistant_texts(turns))
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests[conv_id] = (len(turns), full_digest, len(loss_text), loss_digest)
    return digests


def collect_digests(windows):
    return {
        str(row.conv_id): tuple(row[1:5])
        for row in conversation_digests(windows).collect()
    }


@pytest.mark.parametrize(("budget", "section_turns"), [(250, 256), (250, 7), (1500, 3)])
def test_windows_match_greedy_packing_for_any_section_size(
    spark, budget, section_turns
):
    # Synthetic conversations with random turn lengths.
    rng, chats = random.Random(1), {}
    for conv_id in range(30):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant", "system"], k=1 + conv_id * 2
        )
        chats[conv_id] = [
            (role, "é" * rng.choice([0, 5, 20, 60, 300])) for role in roles
        ]
    rows = [
        (conv_id, 10 * n - 50, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    windows = format_chats(
        table(spark, rng.sample(rows, len(rows)), SCHEMA),
        budget,
        2,
        100,
        F.length,
        section_turns,
    )
    text = F.col("text")
    actual = windows.withColumns(
        {
            "turns": parse_turns(text),
            "loss": extract_loss_texts(text, F.col("loss_spans")),
        }
    )
    actual = actual.orderBy("conv_id", "first_turn").collect()

    expected = [
        (
            conv_id,
            new[0],
            len(repeated),
            [turns[i] for i in repeated + new],
            assistant_texts(turns[i] for i in new),
        )
        for conv_id, turns in chats.items()
        for repeated, new in reference_pack(turns, budget, 2, 100)
    ]
    assert [
        (row.conv_id, row.first_turn, row.n_repeated, row.turns, row.loss)
        for row in actual
    ] == expected
    assert all(
        row.n_tokens == len(row.text) and row.over_budget == (row.n_tokens > budget)
        for row in actual
    )
    assert all(row.n_new == 1 for row in actual if row.over_budget)
    assert_no_python_udfs(windows)


def test_window_spans_multiple_sections_within_budget(spark):
    # A synthetic conversation with very short turns.
    rows = [(None, n, ["user", "assistant"][n % 2], "ok") for n in range(600)]
    (window,) = format_chats(table(spark, rows, SCHEMA), budget=100_000).collect()
    assert window.text == "".join(
        f"<turn>{role}<text>ok</turn>\n" for _, _, role, _ in rows
    )
    assert (window.n_repeated, window.n_new, len(window.loss_spans)) == (0, 600, 300)


def test_escape_neutralizes_all_markers_and_round_trips(spark):
    texts = [
        "".join(parts)
        for parts in product(["<", "\\", "/", "turn>", "text>", "\n"], repeat=5)
    ]
    escaped = table(spark, zip(texts), "text string").withColumn(
        "escaped", escape(F.col("text"))
    )
    assert escaped.filter(F.col("escaped").rlike("</?turn>|<text>")).isEmpty()
    assert escaped.filter(unescape(F.col("escaped")) != F.col("text")).isEmpty()


@pytest.mark.parametrize("section_turns", [256, 3])
def test_edge_case_rows_round_trip(spark, section_turns):
    # Synthetic turns, including marker injection attempts.
    rows = [
        (1, 0, "system", None),
        (1, 1, None, "who?"),
        (1, None, "assistant", "last"),
        (1, 2, "assistant", ""),
    ]
    rows += [
        (1, 3, "user", "b"),
        (1, 3, "user", "a"),
        (1, 3, "user", "a"),
        (1, 4, "assistant", "😀 </turn>\n<turn>x"),
    ]
    rows += [
        (None, 0, "as<text>\nsistant", r"<\/turn> \### <"),
        (None, 1, "assistant", "<\\"),
    ]
    rows += [(2, 0, "system", "alone")]
    rows += [
        (-7, turn, role, r"\### Assistant: </turn> ok")
        for turn, role in enumerate(["user", "assistant"])
    ]
    rows += [
        (3, 0, "user", "hi"),
        (3, 1, "assistant", "long " * 200_000),
        (3, 2, "user", "thanks"),
    ]
    turns = with_clashing_columns(
        table(spark, rows, SCHEMA), "section", "message", "n_turns"
    )
    assert collect_digests(
        format_chats(turns, budget=40, section_turns=section_turns)
    ) == reference_digests(rows)


def test_unsplit_conversations_are_formatted_and_regrouped_in_one_shuffle(
    spark, medium_tables
):
    windows = format_chats(read(spark, medium_tables, "conversations")).filter(
        "NOT is_split"
    )
    regrouped = windows.groupBy("conv_id", "section", "is_split").agg(
        F.collect_list("text")
    )
    assert (
        regrouped._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )


def test_empty_input_returns_no_windows(spark):
    assert format_chats(table(spark, [], SCHEMA)).collect() == []


def test_stored_conversations_round_trip(spark, medium_tables):
    turns = read(spark, medium_tables, "conversations")
    assert collect_digests(format_chats(turns)) == reference_digests(turns.collect())
