"""Identify languages with one unigram model per language over a fixed public subword vocabulary.

A text's likelihood is marginalised over all of its segmentations into subword pieces using the
forward algorithm. Piece probabilities are learned by expectation maximisation over the same
lattices; see Kudo, "Subword regularization" (2018). Pieces never cross word boundaries, so the
likelihood factorises by word and each distinct word is scored only once per chunk.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.llm.support.arrays import (
    sizes_to_offsets,
    find_run_boundaries,
    sizes_to_group_ids,
    ranges,
)
from effectframe.llm.support.rows import quoted_col, pack_columns, unpack_columns
from effectframe.llm.support.texts import (
    TextBuffer,
    TokenizedTexts,
    byte_lengths,
    iter_chunk_slices,
    make_chunked,
    split_words,
)
from effectframe.llm.support.workspace import Workspace

UNDETERMINED = "und"

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_TEXT_CHUNK_BYTES = 4 << 20
_MAX_LATTICE_CELLS = 1 << 18
_SEGMENT_BYTES = 1024


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level trie of subword pieces. ``edges[i]`` is the edge into node ``i + 1``, encoded as parent * 256 + byte."""

    edges: np.ndarray
    piece_at: np.ndarray
    n_pieces: int

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> Vocabulary:
        """Build a vocabulary with ids in sorted order, adding all single bytes so that any text can be tokenised."""
        piece_ids = {
            piece: i
            for i, piece in enumerate(
                sorted({*pieces, *(bytes([byte]) for byte in range(256))})
            )
        }
        prefixes = {
            piece[:size] for piece in piece_ids for size in range(1, len(piece) + 1)
        }
        bfs_order = sorted({b"", *prefixes}, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: i for i, prefix in enumerate(bfs_order)}
        edges = [
            node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in node_ids if prefix
        ]
        return cls(
            np.array(edges),
            np.array([piece_ids.get(prefix, -1) for prefix in node_ids]),
            len(piece_ids),
        )

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a tiktoken rank file, defaulting to the multilingual one in the ``TOKENIZER_DIR`` directory."""
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        )
        return cls.of(
            [
                base64.b64decode(line.split()[0])
                for line in rank_file.read_bytes().splitlines()
                if line
            ]
        )

    def occurrences(
        self, texts: TextBuffer
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find all piece matches within each text, yielding ``(size, last byte positions, piece ids)`` per piece size."""
        starts = np.arange(len(texts.data))
        nodes = 0
        size = 0
        remaining = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - starts
        while len(starts):
            edges = nodes * 256 + texts.data[starts + size]
            nodes = np.searchsorted(self.edges, edges, "right")
            size = size + 1
            is_prefix = self.edges[nodes - 1] == edges
            if len(matches := np.flatnonzero(is_prefix & (self.piece_at[nodes] >= 0))):
                yield size, starts[matches] + size - 1, self.piece_at[nodes[matches]]
            can_extend = is_prefix & (remaining[starts] > size)
            starts = starts[can_extend]
            nodes = nodes[can_extend]


@dataclass(frozen=True)
class LanguageModel:
    """Log priors for the sorted ``languages``, and a log probability matrix of shape (pieces, languages)."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray


def train_languages(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_iterations: int = 3,
    smoothing: float = 0.01,
    text_column: str = "text",
    label_column: str = "lang",
    max_languages: int = 512,
) -> LanguageModel:
    """Train a language identification model on the full text of all labelled documents.

    Words are counted per language in a single scan. Each EM iteration is then one pass over the
    distinct words that collects at most one value per piece and language. To bound the model size,
    more than ``max_languages`` distinct labels raise a ``ValueError``.

    Rows with a null label or no letters are ignored, and duplicate rows are each counted. With no
    training rows, the model predicts ``UNDETERMINED`` for every text.
    """
    examples = docs.select(
        quoted_col(label_column).cast("string").alias("lang"),
        _to_valid_utf8(text_column).alias("text"),
    )
    examples = examples.filter(F.col("lang").isNotNull() & _has_letter())
    label_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(label_counts) > max_languages:
        raise ValueError(f"{label_column} has more than {max_languages} values.")
    priors = np.array(list(label_counts.values())) / max(sum(label_counts.values()), 1)
    uniform_log_probs = _to_log_probs(np.ones((vocabulary.n_pieces, len(label_counts))))
    model = LanguageModel(
        vocabulary, list(label_counts), np.log(priors), uniform_log_probs
    )

    with Workspace(docs.sparkSession, "language") as workspace:
        word_counts = examples.mapInArrow(
            partial(_count_words, model.languages), "language int, word binary, n long"
        )
        word_counts = workspace.store(
            word_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(n_iterations):
            expected_counts = word_counts.mapInArrow(
                partial(_compute_expected_counts, model), "cell long, n double"
            )
            flat_indices, sums = (
                expected_counts.groupBy("cell").sum("n").toArrow().columns
            )
            counts = np.full(model.log_pieces.shape, smoothing)
            counts.ravel()[flat_indices.to_numpy()] += sums.to_numpy()
            model = replace(model, log_pieces=_to_log_probs(counts))
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``lang_score``, its posterior probability.

    Case, ASCII digits and ASCII punctuation are ignored. A text that is null or has no letters is
    ``UNDETERMINED``, with score 0. Ties are broken by language sort order. Texts and words of any length
    are marginalised over all segmentations, and duplicate rows get the same result. Output columns
    overwrite input columns of the same name, other columns pass through, and empty input gives empty output.
    """
    prediction = F.arrow_udf(
        make_chunked(partial(_predict_languages, model), _TEXT_CHUNK_BYTES),
        "lang string, score double",
    )("text")
    return unpack_columns(
        pack_columns(docs, text=_to_valid_utf8(text_column)),
        lang_pred=F.when(_has_letter(), prediction["lang"]).otherwise(UNDETERMINED),
        lang_score=F.when(_has_letter(), prediction["score"]).otherwise(0.0),
    )


class Lattice:
    """The segmentation lattice of a batch of words, with a node per byte boundary and an edge per piece match.

    The recursion takes one step per byte, so long words are split into segments that are processed in
    parallel. Each segment has *lead* nodes, copies of the nodes just before it, for pieces that cross
    the boundary. The values at its *exit* nodes, its own last nodes, depend linearly on the lead nodes.
    These transfer matrices are computed first and propagate values from one segment to the next, so
    results do not depend on ``segment_bytes``.
    """

    def __init__(
        self,
        words: pa.Array,
        vocabulary: Vocabulary,
        segment_bytes: int = _SEGMENT_BYTES,
    ) -> None:
        """Build the lattice, prefixing each word with a space as the vocabulary's pieces expect."""
        texts = TextBuffer.of(pc.binary_join_element_wise(b" ", words, b""))
        word_sizes = np.diff(texts.offsets)
        n_segments = -(word_sizes // -segment_bytes)
        word_ids = sizes_to_group_ids(n_segments)
        index_in_word = ranges(0, n_segments)
        segment_sizes = np.minimum(
            word_sizes[word_ids] - segment_bytes * index_in_word, segment_bytes
        )
        segment_ids = sizes_to_group_ids(segment_sizes)
        byte_offsets = ranges(0, segment_sizes)

        matches = list(vocabulary.occurrences(texts))
        overlap = max(
            (
                size - int(byte_offsets[last_bytes].min())
                for size, last_bytes, _ in matches
            ),
            default=1,
        )
        lead_sizes = np.where(n_segments[word_ids] > 1, overlap, 1)
        bounds = sizes_to_offsets(lead_sizes + segment_sizes)
        later_segments = np.flatnonzero(index_in_word)
        self._n_places = bounds[-1]
        self._ends = bounds[np.cumsum(n_segments)] - 1
        self._leads = bounds[later_segments, None] + np.arange(overlap)
        self._exits = bounds[later_segments + 1, None] + np.arange(-overlap, 0)

        targets = (bounds[:-1] + lead_sizes)[segment_ids] + byte_offsets
        step_ids = (
            byte_offsets + segment_bytes * (index_in_word > 0)[segment_ids]
        ).astype(np.min_scalar_type(2 * segment_bytes))
        steps = []
        for size, last_bytes, pieces in matches:
            order = np.argsort(step_ids[last_bytes], kind="stable")
            edge_steps, sources, pieces = (
                step_ids[last_bytes[order]],
                targets[last_bytes[order]] - size,
                pieces[order],
            )
            # Edges in a step have the same size and end offset, so no two of them share a node.
            steps += [
                (int(edge_steps[start]), size, sources[start:end], pieces[start:end])
                for start, end in pairwise(find_run_boundaries(edge_steps))
            ]
        steps.sort(key=lambda step: step[:2])
        self._first_steps = [step[1:] for step in steps if step[0] < segment_bytes]
        self._later_steps = [step[1:] for step in steps if step[0] >= segment_bytes]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over its segmentations, for each column of ``log_probs``."""
        return self._forward_to_exits(log_probs, self._transfers(log_probs))[self._ends]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts for one language by the forward-backward algorithm, weighted by ``word_counts``."""
        transfers = self._transfers(log_probs)
        forward = _run_forward_steps(
            self._forward_to_exits(log_probs, transfers), self._later_steps, log_probs
        )
        backward = np.full(self._n_places, -np.inf)
        backward[self._ends] = np.log(word_counts) - forward[self._ends]
        for lead_nodes, exit_nodes, transfer in zip(
            self._leads[::-1], self._exits[::-1], transfers[::-1]
        ):
            backward[lead_nodes - len(lead_nodes)] = np.logaddexp.reduce(
                transfer + backward[exit_nodes], axis=1
            )
        counts = np.zeros(len(log_probs))
        for size, sources, pieces in reversed(self._first_steps + self._later_steps):
            outgoing = log_probs[pieces] + backward[sources + size]
            backward[sources] = np.logaddexp(backward[sources], outgoing)
            np.add.at(counts, pieces, np.exp(forward[sources] + outgoing))
        return counts

    def _transfers(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute the lead-to-exit log probability matrix for every segment after a word's first."""
        n_later_segments, overlap = self._leads.shape
        transfers = np.empty((n_later_segments, overlap, overlap, *log_probs.shape[1:]))
        for lead_index in range(overlap if n_later_segments else 0):
            forward = np.full((self._n_places, *log_probs.shape[1:]), -np.inf)
            forward[self._leads[:, lead_index]] = 0
            transfers[:, lead_index] = _run_forward_steps(
                forward, self._later_steps, log_probs
            )[self._exits]
        return transfers

    def _forward_to_exits(
        self, log_probs: np.ndarray, transfers: np.ndarray
    ) -> np.ndarray:
        """Compute forward values for each word's first segment and for the lead and exit nodes of its later segments."""
        forward = _run_forward_steps(
            np.zeros((self._n_places, *log_probs.shape[1:])),
            self._first_steps,
            log_probs,
        )
        for lead_nodes, exit_nodes, transfer in zip(
            self._leads, self._exits, transfers
        ):
            forward[lead_nodes] = forward[lead_nodes - len(lead_nodes)]
            forward[exit_nodes] = np.logaddexp.reduce(
                forward[lead_nodes][:, None] + transfer, axis=0
            )
        return forward


def _run_forward_steps(
    forward: np.ndarray, steps: list[tuple], log_probs: np.ndarray
) -> np.ndarray:
    """Run the given steps of the forward recursion, updating ``forward`` in place."""
    for size, sources, pieces in steps:
        incoming = forward.take(sources, axis=0) + log_probs.take(pieces, axis=0)
        # Every byte is a piece, so edges of size 1 reach each node first and initialise its value.
        forward[sources + size] = (
            incoming if size == 1 else np.logaddexp(forward[sources + size], incoming)
        )
    return forward


def _to_valid_utf8(name: str) -> Column:
    return F.make_valid_utf8(quoted_col(name).cast("string"))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _to_log_probs(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0))


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(TextBuffer.of(pc.utf8_lower(texts)), _IS_WORD_BYTE)


def _count_words(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_chunk_slices(byte_lengths(texts), _TEXT_CHUNK_BYTES):
                words = _words(texts[chunk])
                lang_ids = np.full(
                    len(words.vocabulary), languages.index(lang), np.int32
                )
                yield pa.record_batch(
                    {
                        "language": lang_ids,
                        "word": words.vocabulary,
                        "n": np.bincount(words.codes),
                    }
                )


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(model.log_pieces.shape)
    for batch in batches:
        for lang_id in batch["language"].unique().to_pylist():
            words = batch.filter(pc.equal(batch["language"], lang_id))
            for chunk in iter_chunk_slices(
                byte_lengths(words["word"]), _MAX_LATTICE_CELLS
            ):
                lattice = Lattice(words["word"][chunk], model.vocabulary)
                word_counts = words["n"][chunk].to_numpy()
                counts[:, lang_id] += lattice.expected_counts(
                    model.log_pieces[:, lang_id].copy(), word_counts
                )
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "n": counts.ravel()[flat_indices]})


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED)
    scores = np.zeros(len(texts))
    if model.languages:
        words = _words(texts)
        word_log_probs = np.empty((len(words.vocabulary), len(model.languages)))
        for rows in iter_chunk_slices(
            byte_lengths(words.vocabulary), _MAX_LATTICE_CELLS // len(model.languages)
        ):
            word_log_probs[rows] = Lattice(
                words.vocabulary[rows], model.vocabulary
            ).log_likelihoods(model.log_pieces)
        rows = sizes_to_group_ids(np.diff(words.bounds))
        log_joint = np.column_stack(
            [
                np.bincount(rows, log_probs[words.codes], len(texts))
                for log_probs in word_log_probs.T
            ]
        )
        log_joint = log_joint + model.log_priors
        labels = np.array(model.languages)[log_joint.argmax(axis=1)]
        scores = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), scores], ["lang", "score"]
    )
