"""Score toxicity with a linear model over character n-grams that are scaled by naive Bayes log-count ratios.

This follows Wang and Manning, "Baselines and bigrams: simple, good sentiment and topic
classification" (2012). Features are binary (n-gram present or absent), so one insult
counts as much in a long text as in a short one.

Counting and fitting run on the executors, over all labelled texts. The model is a fixed-size hash
table, which bounds driver memory and broadcast size regardless of the number of labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from effectframe.llm.bag_minhash import Multisets, compute_signatures
from effectframe.llm.support.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    find_run_boundaries,
    sizes_to_group_ids,
    mix64,
)
from effectframe.llm.support.rows import (
    DOC_KEY_COLUMNS,
    left_join_on_doc_key,
    quoted_col,
    pack_columns,
    unpack_columns,
    utf8_bytes,
)
from effectframe.llm.support.skew import salted_join
from effectframe.llm.support.texts import byte_lengths, iter_chunk_slices, make_chunked
from effectframe.llm.support.workspace import Workspace
from effectframe.operators.joins import IdBitmap

# N-grams never cross word boundaries, but may include the spaces around a word.
NGRAM_SIZES = range(4, 9)

# The high bits of an n-gram's hash select its slot in the hash table. Each of the four lowest
# nibbles sets one bit in a 16-bit block, and together they form its Bloom filter mask.
_FEATURE_BITS, _MARK_SHIFTS = 42, (0, 4, 8, 12)
_MAX_BUFFERED_COUNTS = 1 << 21
_HASH_BATCH_SIZE = 1 << 16
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# Feature selection thresholds: the G statistic for p = 0.001, and the minimum absolute log-count ratio.
_MIN_EVIDENCE, _MIN_RATIO = 10.83, 1.0

# Near-duplicates are detected with MinHash LSH over short shingles, which are robust to edits.
_SHINGLE_WORDS, _N_BANDS, _BAND_SIZE = 3, 10, 3

_TEXTS_PER_TASK = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A hashed linear model: the log-odds are ``bias`` plus the ``weights`` of the slots hit by a text's selected n-grams.

    Only the occupied slots of the ``2 ** table_bits`` are stored. ``marks`` holds a Bloom filter of
    each slot's selected n-grams, which guards against hash collisions with the millions of other n-grams
    in a long text. A weight is the slot's fitted coefficient times its log-count ratio, stored in ``ratios``.
    """

    table_bits: int
    slots: np.ndarray
    marks: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    penalty: float = 1.0,
    table_bits: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the full text of every document whose integer id appears in ``labels`` as 1 (toxic) or 0 (clean).

    Texts are deduplicated per label, and near-duplicates share a total sample weight of about one, so
    that heavy repetition cannot make ordinary words look predictive. Weighted n-gram counts give
    the log-count ratios, and logistic regression with an L2 ``penalty`` fits the coefficients.
    Every n-gram that discriminates between the classes gets a weight; those that hash to the same one
    of the ``2 ** table_bits`` slots share it. Each occupied slot takes 32 bytes.

    Null ids and null or invalid labels are ignored, and an id with both labels counts as toxic. Null
    and empty texts have no n-grams, and other columns are ignored. If either class is missing (e.g.
    empty input) or no n-gram is selected, the model predicts the smoothed toxic rate for every text.
    """
    if not penalty > 0 or not 1 <= table_bits <= _FEATURE_BITS - 4 * len(_MARK_SHIFTS):
        raise ValueError("The penalty must be positive, and table_bits from 1 to 26.")
    doc_labels = labels.select(
        quoted_col(id_column).alias("doc"),
        quoted_col(label_column).cast("int").alias("label"),
    )
    examples = docs.select(
        quoted_col(id_column).alias("doc"), utf8_bytes(text_column).alias("text")
    )
    examples = IdBitmap(doc_labels.where("label IN (0, 1)"), "doc").listed(examples)
    examples = IdBitmap(doc_labels.where("label = 1"), "doc").flag(examples, "is_toxic")
    deduplicated = examples.groupBy("text", "is_toxic").agg(F.min("doc").alias("doc"))
    buckets = F.arrow_udf(make_chunked(_compute_lsh_buckets), "array<long>")("text")

    with Workspace(docs.sparkSession, "toxicity") as workspace:
        examples = workspace.store(
            deduplicated.withColumns(
                {"variant": F.xxhash64("text"), "buckets": buckets}
            )
        )
        n_clean, n_toxic = examples.selectExpr(
            "count_if(NOT is_toxic)", "count_if(is_toxic)"
        ).first()
        model = ToxicityModel(
            table_bits,
            *np.empty((4, 0), np.int64),
            math.log((n_toxic + 1) / (n_clean + 1)),
        )
        if n_clean and n_toxic:
            examples = _add_sample_weights(examples, workspace)
            model = _fit_log_count_ratios(model, examples, workspace)
        if len(model.slots):
            model = _fit_logistic_regression(
                model,
                examples,
                penalty,
                math.ceil((n_clean + n_toxic) / _TEXTS_PER_TASK),
                workspace,
            )
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed only from the row's full text, without truncation.

    Case and ASCII punctuation are ignored. A null or empty text has no n-grams and is scored from
    the bias alone. Duplicate rows get the same score. An existing ``toxicity`` column is
    overwritten, other columns pass through, and empty input gives empty output.
    """
    score_udf = F.arrow_udf(
        make_chunked(
            partial(_predict_toxicity, _broadcast_model(docs.sparkSession, model))
        ),
        "double",
    )
    return unpack_columns(
        pack_columns(docs, text=utf8_bytes(text_column)), toxicity=score_udf("text")
    )


def _broadcast_model(spark: SparkSession, model: ToxicityModel) -> Broadcast:
    # Broadcast a plain dict so that executors can deserialise it without this package installed.
    return spark.sparkContext.broadcast(vars(model))


def _add_sample_weights(examples: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``weight``, the inverse size of each text's largest LSH bucket, to downweight near-duplicates."""
    doc_buckets = examples.select(
        *DOC_KEY_COLUMNS, F.explode("buckets").alias("bucket")
    )
    bucket_sizes = workspace.store(
        doc_buckets.groupBy("bucket")
        .agg(F.count("*").alias("n_texts"))
        .where("n_texts > 1")
    )
    near_duplicates = salted_join(doc_buckets, bucket_sizes, "bucket", size="n_texts")
    weights = workspace.store(
        near_duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
            (1 / F.max("n_texts")).alias("weight")
        )
    )
    return left_join_on_doc_key(examples.drop("buckets"), weights).fillna(1.0, "weight")


def _fit_log_count_ratios(
    model: ToxicityModel, examples: DataFrame, workspace: Workspace
) -> ToxicityModel:
    """Select the discriminative n-grams and compute each slot's log ratio of toxic to clean relative frequency."""
    sum_exprs = [F.sum(label).alias(label) for label in ("clean", "toxic")]
    counts = examples.mapInArrow(
        _count_features, "feature long, clean double, toxic double"
    )
    counts = workspace.store(counts.groupBy("feature").agg(*sum_exprs))
    totals = counts.selectExpr(
        "greatest(sum(clean), 1) AS clean", "greatest(sum(toxic), 1) AS toxic"
    ).first()
    overall_freq = (F.col("clean") + F.col("toxic")) / sum(totals)
    class_freqs = {
        label: F.col(label) / total for label, total in totals.asDict().items()
    }
    g_statistic = 2 * sum(
        F.col(label) * F.zeroifnull(F.log(freq / overall_freq))
        for label, freq in class_freqs.items()
    )
    # Smooth both frequencies equally, so that rarity alone does not bias an n-gram towards either class.
    log_ratio = F.log(
        (class_freqs["toxic"] + 2 / sum(totals))
        / (class_freqs["clean"] + 2 / sum(totals))
    )
    selected = counts.where(
        (g_statistic >= _MIN_EVIDENCE) & (F.abs(log_ratio) >= _MIN_RATIO)
    )

    mask_sql = " | ".join(
        f"shiftleft(1L, {4 * shift} + int(shiftright(feature, {shift}) & 15))"
        for shift in _MARK_SHIFTS
    )
    hash_table = selected.groupBy(
        F.shiftright("feature", _FEATURE_BITS - model.table_bits).alias("slot")
    )
    hash_table = hash_table.agg(
        F.expr(f"bit_or({mask_sql}) AS marks"), *sum_exprs
    ).select("slot", "marks", log_ratio)
    slots, masks, ratios = (
        column.to_numpy() for column in hash_table.toArrow().sort_by("slot").columns
    )
    return replace(model, slots=slots, marks=masks, ratios=ratios)


def _fit_logistic_regression(
    model: ToxicityModel,
    examples: DataFrame,
    penalty: float,
    n_partitions: int,
    workspace: Workspace,
) -> ToxicityModel:
    """Fit the weights and the bias. Each iteration aggregates one gradient per partition."""
    vectorise = make_chunked(
        partial(_build_scaled_features, _broadcast_model(examples.sparkSession, model))
    )
    features = F.arrow_udf(vectorise, VectorUDT())("text").alias("features")
    train_df = workspace.store(
        examples.select(
            *DOC_KEY_COLUMNS,
            F.col("is_toxic").cast("double").alias("label"),
            "weight",
            features,
        )
    )
    reg_param = penalty / train_df.agg(F.sum("weight")).first()[0]
    regression = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False
    )
    lr_model = regression.fit(
        train_df.coalesce(n_partitions).sortWithinPartitions(*DOC_KEY_COLUMNS)
    )
    return replace(
        model,
        weights=lr_model.coefficients.toArray() * model.ratios,
        bias=lr_model.intercept,
    )


def _compute_lsh_buckets(texts: pa.Array) -> pa.Array:
    """Return each text's LSH band hashes. Chunking is padded because even short texts draw several samples per MinHash value."""
    signature_size = _N_BANDS * _BAND_SIZE
    chunks = list(iter_chunk_slices(byte_lengths(texts) + 8 * signature_size)) or [
        slice(0)
    ]
    signatures = np.concatenate(
        [
            compute_signatures(
                Multisets.of_shingles(texts[chunk], _SHINGLE_WORDS), signature_size
            )
            for chunk in chunks
        ]
    )
    band_hashes = mix64(signatures).reshape(-1, _BAND_SIZE).sum(axis=1).view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(0, len(band_hashes) + 1, _N_BANDS), band_hashes
    )


def _extract_ngram_hashes(
    texts: pa.Array, is_occupied: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct n-grams, optionally only for slots flagged in ``is_occupied``."""
    max_size = max(NGRAM_SIZES)
    padded = [
        f" {text.translate(_PUNCTUATION_TO_SPACE).decode(errors='replace').lower()} "
        for text in texts.fill_null(b"").tolist()
    ]
    offsets = sizes_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer(
        "".join([*padded, " " * max_size]).encode("utf-32-le"), np.uint32
    )

    key_batches = [np.empty(0, np.int64)]
    for batch_start in range(0, offsets[-1], _HASH_BATCH_SIZE):
        row_ids = sizes_to_group_ids(
            np.diff(offsets.clip(batch_start, batch_start + _HASH_BATCH_SIZE))
        )
        batch_chars = code_points[
            batch_start : batch_start + len(row_ids) + max_size
        ].astype(np.uint64)
        within_word = np.ones(len(row_ids), bool)
        hashes = np.zeros(len(row_ids), np.uint64)
        keys = []
        for size in range(1, max_size + 1):
            last_chars = batch_chars[size - 1 :][: len(row_ids)]
            hashes = (hashes + last_chars) * np.uint64(GOLDEN_GAMMA)
            if size in NGRAM_SIZES:
                features = (hashes >> 64 - _FEATURE_BITS).view(np.int64)
                is_candidate = is_occupied is None or is_occupied.take(
                    features >> _FEATURE_BITS - (len(is_occupied) - 1).bit_length()
                )
                starts = np.flatnonzero(within_word & is_candidate)
                keys.append(row_ids[starts] << _FEATURE_BITS | features[starts])
            if size > 1:
                within_word &= last_chars != ord(" ")
        key_batches.append(_sort_unique(np.concatenate(keys)))
    return np.divmod(
        _sort_unique(np.concatenate(key_batches), nearly_sorted=True),
        1 << _FEATURE_BITS,
    )


def _sort_unique(keys: np.ndarray, nearly_sorted: bool = False) -> np.ndarray:
    """Return the sorted distinct keys. The input is sorted in place."""
    keys.sort(stable=nearly_sorted)
    return keys[find_run_boundaries(keys)[:-1]]


def _find_active_slots(
    model: ToxicityModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs of row index and index into ``model.slots`` for the selected n-grams in ``texts``."""
    is_occupied = np.zeros(1 << model.table_bits, bool)
    is_occupied[model.slots] = True
    row_ids, features = _extract_ngram_hashes(texts, is_occupied)
    slot_indices = np.searchsorted(
        model.slots, features >> _FEATURE_BITS - model.table_bits
    )
    masks = np.bitwise_or.reduce(
        [1 << 4 * shift + (features >> shift & 15) for shift in _MARK_SHIFTS]
    )
    matches = np.flatnonzero(model.marks[slot_indices] & masks == masks)
    unique_matches = matches[
        find_run_boundaries(row_ids[matches], slot_indices[matches])[:-1]
    ]
    return row_ids[unique_matches], slot_indices[unique_matches]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's weighted document frequency per class, partially aggregated in a bounded buffer."""

    def aggregate_buffer(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        features, signed_weights = map(np.concatenate, zip(*buffer))
        encoded = pa.array(features).dictionary_encode()
        clean, toxic = np.array(
            [
                np.bincount(encoded.indices, np.maximum(sign * signed_weights, 0))
                for sign in (-1, 1)
            ],
            float,
        )
        return pa.record_batch(
            {"feature": encoded.dictionary, "clean": clean, "toxic": toxic}
        )

    buffer = []
    for batch in batches:
        signed_weights = (
            np.where(batch["is_toxic"].to_numpy(zero_copy_only=False), 1, -1)
            * batch["weight"].to_numpy()
        )
        for chunk in iter_chunk_slices(byte_lengths(batch["text"])):
            row_ids, features = _extract_ngram_hashes(batch["text"][chunk])
            buffer.append((features, signed_weights[chunk][row_ids]))
            if sum(len(features) for features, _ in buffer) > _MAX_BUFFERED_COUNTS:
                yield aggregate_buffer(buffer)
                buffer = []
    if buffer:
        yield aggregate_buffer(buffer)


def _build_scaled_features(shared: Broadcast, texts: pa.Array) -> pa.Array:
    """Return each text's log-count ratios in MLlib's sparse vector layout: type 0, size, indices and values."""
    model = ToxicityModel(**shared.value)
    row_ids, slot_indices = _find_active_slots(model, texts)
    offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    header_fields = [
        np.zeros(len(texts), np.int8),
        np.full(len(texts), len(model.slots), np.int32),
    ]
    list_fields = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (slot_indices.astype(np.int32), model.ratios[slot_indices])
    ]
    vector_type = to_arrow_type(VectorUDT.sqlType())
    return pa.StructArray.from_arrays(
        [*header_fields, *list_fields], vector_type.names
    ).cast(vector_type)


def _predict_toxicity(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model = ToxicityModel(**shared.value)
    row_ids, slot_indices = _find_active_slots(model, texts)
    log_odds = (
        np.bincount(row_ids, model.weights[slot_indices], len(texts)) + model.bias
    )
    return pa.array(np.exp(-np.logaddexp(0, -log_odds)))
