"""Format conversations as training windows within a token budget, with a loss mask over the target text.

Each turn is formatted as ``<turn>role<text>text</turn>`` followed by a newline. If a role or text
contains one of these three markers, it is escaped with a backslash after the ``<``; a marker that
already has backslashes there gets one more. Content therefore cannot be mistaken for a marker, and
removing one backslash restores the original.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.llm.support import packing
from effectframe.llm.support.skew import with_prefix_sum
from effectframe.llm.support.workspace import Workspace
from effectframe.operators.columns import once
from effectframe.operators.joins import join_null_safe, join_lookup
from effectframe.operators.snapshot import create_snapshot

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
_TAG_LOOKAHEAD_PATTERN = r"(?=\\*+(?:/?turn|text)>)"


def escape(content: Column) -> Column:
    """Escape any turn markers in ``content``."""
    return F.regexp_replace(content, f"<{_TAG_LOOKAHEAD_PATTERN}", r"<\\")


def unescape(content: Column) -> Column:
    """Restore content escaped by ``escape``."""
    return F.regexp_replace(content, rf"<\\{_TAG_LOOKAHEAD_PATTERN}", "<")


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: one token per six letters of a word, per three digits, or per symbol."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}{1,3}|\S"))


def format_chats(
    turns: DataFrame,
    budget: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    section_turns: int = 256,
) -> DataFrame:
    """Split conversations (rows of ``conv_id``, ``turn``, ``role`` and ``text``) into windows of whole turns.

    Each window repeats the system turn, if the conversation starts with one, then the most recent
    turns, limited by ``history_turns`` and ``history_tokens``. It is then filled with as many new
    turns as fit the ``budget``. Every turn is new in exactly one window. Returns one row per window:

    * ``conv_id`` and ``first_turn``: the conversation and the zero-based position of the first new turn.
    * ``text`` and ``n_tokens``: the window text and the sum of ``count_tokens`` over its formatted turns.
    * ``n_repeated`` and ``n_new``: the number of repeated and new turns.
    * ``loss_spans``: half-open code point ranges covering the text of new assistant turns.
    * ``over_budget``: whether a single new turn exceeded the budget even without history. Turns are never truncated.
    * ``section``: the index of the block of ``section_turns`` turns that contains the first new turn.
    * ``is_split``: whether the conversation has multiple sections.

    A task collects one section or one window at a time, never a whole long conversation. The windows
    match those from packing the whole conversation sequentially, regardless of ``section_turns``.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text; duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces no windows.
    """
    if budget < 1 or history_tokens < 0 or not 0 <= history_turns < section_turns:
        raise ValueError(
            "The budget must be positive, and the history not negative and shorter than a section."
        )
    format_sections = partial(
        _format_and_count_tokens,
        section_turns,
        count_tokens,
        budget,
        history_turns,
        history_tokens,
    )
    content_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    messages = turns.select(
        "conv_id",
        F.struct(F.isnull("turn").alias("is_last"), "turn", *content_cols).alias(
            "message"
        ),
    )
    long_convs = (
        messages.groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"))
        .filter(F.col("n_turns") > section_turns)
    )
    long_convs = create_snapshot(long_convs, longest=F.max("n_turns"))
    messages = join_lookup(messages, long_convs, ["conv_id"], weight="n_turns")

    short_convs = _collect_section_messages(
        messages.filter("n_turns IS NULL").selectExpr(
            "*", "true AS is_own", "true AS may_open"
        ),
        "conv_id",
    )
    short_convs = short_convs.withColumns(
        {"section": F.expr("0L"), "state": packing.initial_state()}
    )
    windows = _build_window_fragments(format_sections(short_convs)).withColumn(
        "is_split", F.lit(False)
    )
    if long_convs.n_rows:
        with Workspace(turns.sparkSession, "chat") as workspace:
            assigned = _assign_sections(
                messages.filter("n_turns IS NOT NULL"), section_turns, history_turns
            )
            sections = workspace.store(
                format_sections(
                    _collect_section_messages(assigned, "conv_id", "section")
                )
            )
            n_sections = math.ceil(long_convs.totals["longest"] / section_turns)
            transitions = sections.withColumn(
                "stretch", packing.joined(F.col("items"), budget)
            )
            states = packing.compute_entry_states(
                transitions,
                "conv_id",
                n_sections,
                max(section_turns, 2),
                budget,
                workspace,
            )
            fragments = _build_window_fragments(
                join_null_safe(sections, states, ["conv_id", "section"])
            )
            windows = windows.unionByName(
                workspace.keep(_merge_window_fragments(fragments)).withColumn(
                    "is_split", F.lit(True)
                )
            )

    prefix_len = len(f"{TURN_START}assistant{TEXT_START}")
    suffix_len = len(TURN_END)
    targets_sql = (
        "filter(sequence(n_repeated, size(turns) - 1), i -> turns[i].is_target)"
    )
    return windows.withColumn(
        "offsets", _prefix_sums(F.transform("turns.text", F.length))
    ).selectExpr(
        "conv_id",
        "first_turn",
        "array_join(turns.text, '') AS text",
        "n_tokens",
        "n_repeated",
        "n_new",
        f"transform({targets_sql}, i -> struct(offsets[i] + {prefix_len} AS start, offsets[i + 1] - {suffix_len} AS end)) loss_spans",
        f"n_tokens > {budget} AS over_budget",
        "section",
        "is_split",
    )


def parse_turns(text: Column) -> Column:
    """Parse a window's text back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, TEXT_START, 1), F.lit(len(TURN_START) + 1)
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, TEXT_START, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    span_texts = F.transform(
        loss_spans,
        lambda span: F.substr(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return F.transform(span_texts, unescape)


def _assign_sections(
    messages: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn of a long conversation to its ``section`` and copy it to later sections that may repeat it."""
    bucket = F.struct(
        "message.is_last", F.floor(F.col("message.turn") / section_turns).alias("range")
    )
    numbered = with_prefix_sum(
        messages, "position", F.lit(1), ["conv_id"], bucket, ["message"]
    )
    own_section_sql = f"position div {section_turns}"
    last_position_sql = f"if(position = 0 AND message.role = 'system', n_turns, position + {history_turns})"
    last_section_sql = f"least({last_position_sql}, n_turns - 1) div {section_turns}"
    exploded = numbered.selectExpr(
        "*", f"explode(sequence({own_section_sql}, {last_section_sql})) AS section"
    )
    return exploded.selectExpr(
        "conv_id",
        "section",
        f"section = {own_section_sql} AS is_own",
        "message",
        "position = 0 AS may_open",
    )


def _collect_section_messages(assigned: DataFrame, *keys: str) -> DataFrame:
    """Collect each section's sorted ``messages`` and ``n_system`` (0 or 1); the first ``n_lent`` are carried over."""
    sorted_rows = F.expr(
        "sort_array(collect_list(struct(is_own, message, may_open))) AS rows"
    )
    return (
        assigned.groupBy(*keys)
        .agg(sorted_rows, F.expr("int(count_if(NOT is_own)) AS n_lent"))
        .selectExpr(
            "*",
            "rows.message messages",
            "int(rows[0].may_open AND rows[0].message.role = 'system') n_system",
        )
    )


def _format_and_count_tokens(
    section_turns: int,
    count_tokens: Callable[[Column], Column],
    budget: int,
    history_turns: int,
    history_tokens: int,
    sections: DataFrame,
) -> DataFrame:
    """Add each section's formatted ``turns``, and packing ``items`` for the turns that are not carried over.

    ``before[i]`` is the number of tokens before turn i, so every budget check compares two prefix
    sums. A window that starts at turn i repeats the history from turn ``recall[i]`` onward.
    """

    def format_turn(message: Column) -> Column:
        prefix = F.concat(F.lit(TURN_START), escape(message["role"]), F.lit(TEXT_START))
        text = F.concat(prefix, escape(message["text"]), F.lit(TURN_END))
        return F.struct(
            text.alias("text"), (message["role"] == "assistant").alias("is_target")
        )

    def build_item(index: Column) -> Column:
        token_offsets = F.col("before")
        position = F.col("section") * section_turns + index - F.col("n_lent")
        used_tokens = (
            token_offsets[F.least("n_system", index)]
            + token_offsets[index + 1]
            - token_offsets[F.col("recall")[index]]
        )
        return packing.item_transition(
            token_offsets[index + 1] - token_offsets[index],
            packing.window_state(budget - used_tokens, position),
        )

    remaining_budget_sql = f"{budget} - before[least(n_system, first)]"
    history_start_sql = f"""transform(sequence(0, size(turns) - 1), first -> array_min(filter(
        sequence(greatest(first - {history_turns}, least(n_system, first)), first),
        i -> i = first
            OR before[first] - before[i] <= {history_tokens} AND before[first + 1] - before[i] <= {remaining_budget_sql})))"""
    return (
        sections.withColumn("turns", F.transform("messages", format_turn))
        .withColumn("before", _prefix_sums(F.transform("turns.text", count_tokens)))
        .withColumn("recall", F.expr(history_start_sql))
        .withColumn(
            "items",
            F.transform(F.expr("sequence(n_lent, size(turns) - 1)"), build_item),
        )
        .drop("rows", "messages")
    )


def _build_window_fragments(sections: DataFrame) -> DataFrame:
    """Pack each section from its entry ``state`` and return one fragment per window and section.

    Only the first fragment of a window includes the repeated turns.
    """
    starts_window_sql = (
        "states[first - n_lent + 1].first != states[first - n_lent].first"
    )
    fragment_starts_sql = f"filter(sequence(n_lent, size(turns) - 1), first -> first = n_lent OR {starts_window_sql})"
    fragment_sql = f"""struct(
        states[first - n_lent + 1].first AS first_turn,
        if({starts_window_sql}, least(n_system, first), 0) AS n_pinned,
        if({starts_window_sql}, recall[first], first) AS recalled,
        first AS first,
        coalesce(get(firsts, number + 1), size(turns)) AS stop)"""
    return (
        sections.withColumn(
            "states", once(packing.scan_states(F.col("items"), F.col("state")))
        )
        .withColumn("firsts", once(F.expr(fragment_starts_sql)))
        .selectExpr(
            "*", f"inline(transform(firsts, (first, number) -> {fragment_sql}))"
        )
        .selectExpr(
            "conv_id",
            "first_turn",
            "concat(slice(turns, 1, n_pinned), slice(turns, recalled + 1, stop - recalled)) AS turns",
            "before[n_pinned] + before[stop] - before[recalled] AS n_tokens",
            "n_pinned + first - recalled AS n_repeated",
            "stop - first AS n_new",
            "section",
        )
    )


def _merge_window_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments from adjacent sections into complete windows. The token budget bounds the size of each group."""
    return fragments.groupBy("conv_id", "first_turn").agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(section, turns))).turns) AS turns"
        ),
        F.sum("n_tokens").alias("n_tokens"),
        *(F.sum(name).cast("int").alias(name) for name in ("n_repeated", "n_new")),
        F.min("section").alias("section"),
    )


def _prefix_sums(values: Column) -> Column:
    """Return the prefix sums of an array, with a leading 0."""
    return F.aggregate(
        values,
        F.expr("array(0L)"),
        lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
    )
