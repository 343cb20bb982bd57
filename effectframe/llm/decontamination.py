"""Detect and remove benchmark text from training documents.

The benchmark items' words are indexed in a generalised suffix automaton (Blumer et al., "Complete inverted
files for efficient text retrieval and analysis", 1987). Each task streams its documents through it to find
the longest match with any item ending at each word, in constant time per word and without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.llm.support.arrays import (
    find_run_boundaries,
    spans_to_mask,
    sizes_to_group_ids,
)
from effectframe.llm.support.rows import (
    DOC_KEY_COLUMNS,
    left_join_on_doc_key,
    pack_documents,
    unpack_columns,
    utf8_bytes,
)
from effectframe.llm.support.texts import (
    SPANS_SCHEMA,
    TextBuffer,
    TokenizedTexts,
    cut_out,
    make_chunked,
    split_words,
)
from effectframe.llm.support.workspace import Workspace
from effectframe.operators.ordering import add_running_totals
from effectframe.operators.snapshot import create_snapshot

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_MATCH_RESULT_SCHEMA = (
    f"n_words long, n_hit long, spans {SPANS_SCHEMA}, item_ids array<string>"
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every benchmark match that spans at least ``min_words`` words or ``min_coverage`` of the item's words.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A to Z lowercased. The following columns are added:

    * ``n_words`` and ``n_hit``: the total and matched word counts.
    * ``item_ids``: the ids of the matching items, as distinct sorted strings.
    * ``contaminated``: whether any word matched.
    * ``removed_spans`` and ``kept_text``: the byte ranges of consecutive matched words, and the remaining text.

    Each automaton is built from at most ``automaton_bytes`` of items, plus one item, and uses about
    80 times that much memory per task. A larger benchmark is sharded, with one scan per shard.

    Null texts have no words. Items without words match nothing, and items with a null id are matched
    but not listed. Each result depends only on the row's text, so null ids and duplicate rows are
    allowed. Texts of any length are streamed in full. Output columns overwrite input columns of the
    same name, and other columns pass through. Empty input produces empty output, and an empty
    benchmark matches nothing.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1."
        )
    *earlier_shards, last_shard = _parts(benchmark, automaton_bytes)
    null_spans = F.lit(None).cast(SPANS_SCHEMA)
    empty_item_ids = F.array().cast("array<string>")

    def match_shard(shard: DataFrame, known_spans: Column) -> Column:
        automaton = ItemAutomaton(shard.collect(), min_words, min_coverage)
        return F.arrow_udf(make_chunked(automaton.scan), _MATCH_RESULT_SCHEMA)(
            "text", known_spans
        )

    packed_df = pack_documents(docs, id_column, text_column)
    if earlier_shards:
        with Workspace(docs.sparkSession, "decontamination") as workspace:
            scan_dfs = (
                packed_df.select(
                    *DOC_KEY_COLUMNS, F.inline(F.array(match_shard(shard, null_spans)))
                )
                for shard in earlier_shards
            )
            matches_df = reduce(
                DataFrame.union,
                [workspace.store(scan_df.filter("n_hit > 0")) for scan_df in scan_dfs],
            )
            aggregations = (
                F.flatten(F.collect_set(name)).alias(name)
                for name in ("spans", "item_ids")
            )
            packed_df = left_join_on_doc_key(
                packed_df,
                workspace.keep(matches_df.groupBy(*DOC_KEY_COLUMNS).agg(*aggregations)),
            )
    else:
        packed_df = packed_df.withColumns(
            {"spans": null_spans, "item_ids": empty_item_ids}
        )

    result = F.col("found")
    return unpack_columns(
        packed_df.withColumn("found", match_shard(last_shard, F.col("spans"))),
        n_words=result["n_words"],
        n_hit=result["n_hit"],
        item_ids=F.sort_array(
            F.array_union(result["item_ids"], F.coalesce("item_ids", empty_item_ids))
        ),
        contaminated=result["n_hit"] > 0,
        removed_spans=result["spans"],
        kept_text=F.arrow_udf(make_chunked(cut_out), "binary")(
            "text", result["spans"]
        ).cast("string"),
    )


def _parts(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and split them into one or more shards of bounded size."""
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes("text").alias("text")
    ).distinct()
    item_bytes = F.zeroifnull(F.octet_length("item_id")) + F.zeroifnull(
        F.octet_length("text")
    )
    snapshot = create_snapshot(items.withColumn("size", item_bytes), size=F.sum("size"))
    cumulative_df = add_running_totals(snapshot, [], ["item_id", "text"], ["size"])
    n_shards = (snapshot.totals["size"] or 0) // shard_bytes + 1
    return [
        cumulative_df.filter(f"size_upto div {shard_bytes} = {shard_id}").select(
            "item_id", "text"
        )
        for shard_id in range(n_shards)
    ]


class SuffixAutomaton:
    """Generalised suffix automaton whose paths from state 0 are the substrings of all added sequences.

    Each state represents the substrings that share a set of end positions. ``length`` is the length of the
    longest one, and ``link`` is the suffix link to the state of their longest suffix that also ends elsewhere.
    """

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, words: Sequence[int]) -> None:
        last = 0
        for word in words:
            if word in self.edges[last]:
                last = self._split_off(last, word)
                continue
            state = self._new_state({}, 0, self.length[last] + 1)
            while last >= 0 and word not in self.edges[last]:
                self.edges[last][word] = state
                last = self.link[last]
            if last >= 0:
                self.link[state] = self._split_off(last, word)
            last = state

    def stream(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        edges = self.edges
        link = self.link
        length = self.length
        state = match_length = 0
        for word in words:
            while state and word not in edges[state]:
                state = link[state]
                match_length = length[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def _split_off(self, source: int, word: int) -> int:
        """Return the state whose longest substring is that of ``source`` plus ``word``, cloning a state if needed."""
        target = self.edges[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._new_state(
            dict(self.edges[target]), self.link[target], self.length[source] + 1
        )
        self.link[target] = clone
        while source >= 0 and self.edges[source].get(word) == target:
            self.edges[source][word] = clone
            source = self.link[source]
        return clone

    def _new_state(self, edges: dict[int, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1


class ItemAutomaton(SuffixAutomaton):
    """Suffix automaton over benchmark items, with states marked by their windows (the shortest qualifying matches)."""

    def __init__(
        self,
        items: Sequence[tuple[str | None, bytes | None]],
        min_words: int,
        min_coverage: float,
    ) -> None:
        super().__init__()
        tokens = _tokenize_normalised(
            pa.array([text for _, text in items], pa.binary())
        )
        self._vocabulary = tokens.vocabulary
        sequences = [
            tokens.codes[start:end].tolist() for start, end in pairwise(tokens.bounds)
        ]
        for words in sequences:
            self.add(words)

        self._windows: dict[int, dict[int, list[str | None]]] = {}
        for (item_id, _), words in zip(items, sequences):
            self._mark_windows(
                item_id,
                words,
                min(min_words, math.ceil(round(min_coverage * len(words), 9))),
            )
        self._shortest = min(
            (min(sizes) for sizes in self._windows.values()), default=min_words
        )
        # For each state, the first state on its suffix link chain (itself included) with a window, or 0 if none.
        self._next_marked = [0] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self._next_marked[state] = (
                state if state in self._windows else self._next_marked[self.link[state]]
            )

    def scan(self, column: pa.Array, known_spans: pa.Array) -> pa.Array:
        """Return the match results for each text, treating ``known_spans`` from other items as already matched."""
        tokens = _tokenize_normalised(column)
        row_ids = sizes_to_group_ids(np.diff(tokens.bounds))
        words = (
            pc.index_in(tokens.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[tokens.codes]
        )
        is_matched = spans_to_mask(
            *np.searchsorted(tokens.starts, tokens.texts.spans_from_arrow(known_spans)),
            len(words),
        )
        windows_by_row = [set() for _ in range(len(column))]

        # An out-of-vocabulary word resets the automaton to state 0, so only long enough runs of known words can match.
        run_bounds = find_run_boundaries(words >= 0, row_ids)
        for run in np.flatnonzero(
            (np.diff(run_bounds) >= self._shortest) & (words[run_bounds[:-1]] >= 0)
        ):
            run_start = int(run_bounds[run])
            for end, state, size in self._occurring_windows(
                words[run_start : run_bounds[run + 1]].tolist()
            ):
                is_matched[run_start + end - size : run_start + end] = True
                windows_by_row[row_ids[run_start]].add((state, size))

        run_bounds = find_run_boundaries(is_matched, row_ids)
        matched_runs = np.flatnonzero(is_matched[run_bounds[:-1]])
        item_ids = [
            {
                item_id
                for state, size in windows
                for item_id in self._windows[state][size]
            }
            - {None}
            for windows in windows_by_row
        ]
        results = {
            "n_words": np.diff(tokens.bounds),
            "n_hit": np.bincount(row_ids[is_matched], minlength=len(column)),
            "spans": tokens.texts.spans_to_arrow(
                tokens.starts[run_bounds[matched_runs]],
                tokens.ends[run_bounds[matched_runs + 1] - 1],
            ),
            "item_ids": pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        }
        return pa.record_batch(results).to_struct_array()

    def _mark_windows(
        self, item_id: str | None, words: Sequence[int], window_size: int
    ) -> None:
        state = 0
        for end, word in enumerate(words, start=1):
            state = self.edges[state][word]
            while self.length[self.link[state]] >= window_size:
                state = self.link[state]
            if end >= window_size:
                self._windows.setdefault(state, {}).setdefault(window_size, []).append(
                    item_id
                )

    def _occurring_windows(
        self, words: Sequence[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the end position, state and size of every window that is a suffix of the longest match at a word."""
        next_marked = self._next_marked
        for end, (state, match_length) in enumerate(self.stream(words), start=1):
            while state := next_marked[state]:
                yield from (
                    (end, state, size)
                    for size in self._windows[state]
                    if size <= match_length
                )
                state = self.link[state]


def _tokenize_normalised(column: pa.Array) -> TokenizedTexts:
    texts = TextBuffer.of(column)
    return split_words(
        TextBuffer(_LOWERCASE_TABLE[texts.data], texts.offsets), _IS_WORD_BYTE
    )
