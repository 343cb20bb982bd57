"""Mix corpus sources to target weights using Sainte-Laguë apportionment of fixed-size blocks.

Each source's documents are shuffled with a seed, repeated up to the epoch limit, and split into
blocks with equal word counts. Block k has the quotient ``target / (2k + 1)``, and the blocks with
the highest quotients are allocated first. Any contiguous range of the allocation is itself
proportional, so splitting it into shards gives every shard an integer quota for each source,
filled by that source's next blocks.

Blocks stay small, so their number grows with the corpus and the full allocation is never
materialized. At each shard boundary, a divisor search computes the cumulative block count per
source and ranks only the few quotients near the cutoff. The quotas are the differences between
consecutive cumulative counts.

Texts are read once, to count their words. All other steps are DataFrame operations on numbers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import constant, quoted
from effectframe.llm.support.rows import (
    DOC_KEY_COLUMNS,
    ROW_COLUMN,
    quoted_col,
    pack_documents,
    unpack_columns,
)
from effectframe.llm.support.skew import hash_range_bucket, with_prefix_sum
from effectframe.llm.support.texts import SPACE_PATTERN, WORD_PATTERN
from effectframe.llm.support.workspace import Workspace
from effectframe.operators.joins import join_null_safe, join_lookup
from effectframe.operators.ordering import add_running_totals
from effectframe.operators.snapshot import Snapshot, create_snapshot

# Targets are accurate to about one block, so cap the block size both in words and relative to the smallest target.
_MAX_BLOCK_WORDS = 128
_MIN_BLOCKS_PER_TARGET = 100


@dataclass(frozen=True)
class SourceMix:
    """The result of ``mix_sources``. All of its views are derived from the quotas."""

    block_words: int
    _rows: DataFrame
    _placed: DataFrame
    _quotas: Snapshot
    _max_epochs: int
    _text_column: str

    def quotas(self) -> DataFrame:
        """Return the nonzero block count, ``n_blocks``, for each ``shard`` and ``source``."""
        return self._quotas.frame.select("source", F.inline("runs")).select(
            "shard", "source", "n_blocks"
        )

    def pieces(self) -> DataFrame:
        """Return the word ranges ``[first_word, end_word)`` in each ``shard``, by ``doc_id`` and ``epoch``."""
        return self._with_pieces().select("source", "doc_id", F.inline("pieces"))

    def summary(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, ``target`` and sampled word count, ``taken``."""
        return self._with_pieces().select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, length_column: str | None = None) -> DataFrame:
        """Return each input row once per time it is sampled, so that its copies total exactly ``taken`` words.

        A source's last block may end inside a document. That copy is truncated at the block boundary,
        and its ``length_column``, if given, is set to the new character count.
        """
        end_word_sql = "explode(transform(sequence(0L, taken - 1, size), before -> least(taken - before, size))) AS end_word"
        copies = (
            self._with_pieces()
            .filter("taken > 0")
            .selectExpr(
                *DOC_KEY_COLUMNS, "source", "size", "0L AS first_word", end_word_sql
            )
        )
        return unpack_columns(self._with_texts(copies, length_column))

    def sharded(self, length_column: str | None = None) -> DataFrame:
        """Return the ``pieces`` with the schema of ``documents``, plus ``shard`` and ``epoch`` columns."""
        pieces = self._with_pieces().select(
            *DOC_KEY_COLUMNS, "source", "size", F.inline("pieces")
        )
        return unpack_columns(
            self._with_texts(pieces, length_column),
            shard=F.col("shard"),
            epoch=F.col("epoch"),
        )

    def _with_pieces(self) -> DataFrame:
        """Intersect each document's word range, in every epoch, with its source's block range for each shard."""
        doc_start_sql = "(epoch * source_size + offset)"
        first_word_sql = (
            f"greatest(run.first_block * {self.block_words} - {doc_start_sql}, 0)"
        )
        end_word_sql = f"least((run.first_block + run.n_blocks) * {self.block_words} - {doc_start_sql}, size)"
        pieces_sql = f"""flatten(transform(sequence(0, {self._max_epochs - 1}), epoch -> transform(
            filter(coalesce(runs, array()), run -> {first_word_sql} < {end_word_sql}),
            run -> struct(run.shard AS shard, epoch AS epoch, {first_word_sql} AS first_word, {end_word_sql} AS end_word))))"""
        taken_sql = "aggregate(pieces, 0L, (words, piece) -> words + piece.end_word - piece.first_word)"
        docs_with_quotas = join_lookup(self._placed, self._quotas, ["source"])
        return docs_with_quotas.withColumn("pieces", F.expr(pieces_sql)).withColumn(
            "taken", F.expr(taken_sql)
        )

    def _with_texts(self, pieces: DataFrame, length_column: str | None) -> DataFrame:
        """Join each piece to its packed row, slicing the text if the piece covers only part of the document."""
        join_key = F.struct(*DOC_KEY_COLUMNS, "source").alias("identity")
        pieces = pieces.select("*", join_key).drop(*DOC_KEY_COLUMNS, "source")
        # Match the join key types exactly so that the join can reuse the deduplication shuffle.
        rows = self._rows.select(
            join_key.cast(pieces.schema["identity"].dataType), ROW_COLUMN
        ).dropDuplicates(["identity"])

        # Split after each word so that every element keeps its leading whitespace.
        words = F.split(
            F.col(ROW_COLUMN)[self._text_column].cast("string"),
            rf"(?<!\A|{SPACE_PATTERN})(?={SPACE_PATTERN})",
        )
        sliced_text = F.array_join(
            F.slice(
                words,
                F.expr("int(first_word + 1)"),
                F.expr("int(end_word - first_word)"),
            ),
            "",
        )
        sliced_row = F.col(ROW_COLUMN)
        for name, value in {
            self._text_column: sliced_text,
            length_column: F.length(sliced_text),
        }.items():
            if name is not None:
                sliced_row = sliced_row.withField(
                    quoted(name),
                    value.cast(rows.schema[ROW_COLUMN].dataType[name].dataType),
                )
        output_row = F.when(
            F.expr("end_word - first_word < size"), sliced_row
        ).otherwise(F.col(ROW_COLUMN))
        return pieces.join(rows, "identity").withColumn(ROW_COLUMN, output_row)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    n_shards: int = 40,
    blocks_per_shard: int = 1024,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> SourceMix:
    """Sample about ``budget`` words (default: the corpus size) in the proportions given by ``weights``.

    ``weights`` has the columns ``source`` and ``weight``. Each target is capped at ``max_epochs`` times
    its source's size, and the excess is redistributed to the other sources by weight. A source's sampled
    word count is within about one block of its target. There are about ``n_shards * blocks_per_shard``
    blocks, or more if needed to limit a block to 128 words and 1% of the smallest positive target. Words
    are never split, so a target below one word may yield no output.
    The result is deterministic for a given seed, regardless of input partitioning.

    Words are delimited by ASCII whitespace; null texts and texts without words are never sampled.
    A null source is treated as a regular source. Sources without a positive weight are excluded, and
    multiple weights for one source are summed. Tied quotients are resolved by source in ascending order,
    nulls last. IDs are integers; duplicate rows and rows with a null ID are treated like any others.
    A text longer than its source's target is truncated to its leading words. Other columns pass through
    regardless of their names, and empty input produces an empty mix.
    """
    if min(max_epochs, n_shards, blocks_per_shard) < 1 or (budget or 0) < 0:
        raise ValueError(
            "Epochs, shards and blocks must be positive, and the budget not negative."
        )
    rows = pack_documents(
        docs,
        id_column,
        text_column,
        doc_id=quoted_col(id_column),
        source=quoted_col(source_column),
    )
    word_count = F.zeroifnull(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))
    ).cast("long")
    shuffle_key = F.xxhash64(*DOC_KEY_COLUMNS, F.lit(seed))

    with Workspace(docs.sparkSession, "mixing") as workspace:
        doc_sizes = workspace.store(
            rows.select(
                *DOC_KEY_COLUMNS,
                "doc_id",
                "source",
                word_count.alias("size"),
                shuffle_key.alias("draw"),
            )
        )
        source_targets = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
        sort_columns = ["draw", *DOC_KEY_COLUMNS]
        doc_offsets = with_prefix_sum(
            doc_sizes,
            "offset",
            F.col("size"),
            ["source"],
            hash_range_bucket(doc_sizes, "draw"),
            sort_columns,
        )
        docs_with_targets = workspace.keep(
            join_lookup(doc_offsets.drop("draw"), source_targets, ["source"])
        )

        total_words = round(source_targets.totals["words"] or 0)
        block_words_limit = math.floor(
            (source_targets.totals["least"] or 0) / _MIN_BLOCKS_PER_TARGET
        )
        block_words = max(
            min(
                math.ceil(total_words / (n_shards * blocks_per_shard)),
                _MAX_BLOCK_WORDS,
                block_words_limit,
            ),
            1,
        )
        total_blocks = round(total_words / block_words)
        shard_ends = [
            -(total_blocks * (shard + 1) // -n_shards) for shard in range(n_shards)
        ]
        quotas = _quotas(source_targets, block_words, shard_ends, max_epochs)
        return SourceMix(
            block_words, rows, docs_with_targets, quotas, max_epochs, text_column
        )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> Snapshot:
    """Compute each source's ``source_size`` and ``target``.

    The snapshot totals hold the sum of the targets (``words``) and the smallest positive target (``least``).
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy("source")
    sources = join_null_safe(
        source_sizes,
        weights.agg(F.sum("weight").cast("double").alias("weight")),
        ["source"],
    )
    sources = create_snapshot(
        sources.withColumn("cap", F.col("source_size") * max_epochs),
        words=F.sum("source_size"),
    )
    budget = (sources.totals["words"] or 0) if budget is None else budget

    # Water-filling: sources reach their caps in order of cap / weight. Each capped source raises the words per unit
    # of weight left for the others, while an uncapped one would lower it, so the maximum is the correct level.
    weighted_sources = sources.derive(sources.frame.filter("weight IS NOT NULL"))
    running_totals = add_running_totals(
        weighted_sources, [], [F.expr("cap / weight"), "source"], ["cap", "weight"]
    )
    remaining_budget = budget - F.expr("cap_upto - cap")
    remaining_weight = F.expr("weight_total - weight_upto + weight")
    words_per_weight = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(
        F.col("cap").cast("double"), F.zeroifnull("weight") * words_per_weight
    )
    targets = sources.frame.select("source", "source_size", target.alias("target"))
    return create_snapshot(
        targets,
        words=F.sum("target"),
        least=F.expr("min(if(target > 0, target, NULL))"),
    )


def _quotas(
    source_targets: Snapshot, block_words: int, shard_ends: list[int], max_epochs: int
) -> Snapshot:
    """Compute each source's ``runs``: the ``n_blocks`` allocated to each ``shard``, starting at ``first_block``.

    ``shard_ends`` holds the cumulative block count at the end of each shard. The cost is a few rows
    per source and shard, regardless of the number of blocks.
    """
    bounds, remaining_blocks = _compute_apportionment_bounds(
        source_targets, block_words, shard_ends, max_epochs
    )
    candidates = bounds.filter("sure < most").selectExpr(
        "*", "explode(sequence(sure, most - 1)) AS block"
    )
    quotients = create_snapshot(
        candidates.selectExpr(
            "shard",
            "source",
            "block",
            "target / (2 * block + 1) AS quotient",
            "1L AS seats",
        )
    )
    ranked = add_running_totals(
        quotients,
        ["shard"],
        [F.desc("quotient"), F.asc_nulls_last("source"), "block"],
        ["seats"],
    )
    selected = ranked.filter(
        F.col("seats_upto") <= _lookup_by_shard(remaining_blocks)
    ).select("source", "shard", "seats")

    allocated = (
        bounds.select("source", "shard", "sure")
        .union(selected)
        .groupBy("source", "shard")
    )
    allocated = allocated.agg(F.sum("sure").alias("seats")).groupBy("source")
    allocated = allocated.agg(
        F.expr(
            "array_prepend(sort_array(collect_list(struct(shard, seats))).seats, 0L) AS held"
        )
    )
    run_sql = "struct(shard AS shard, held[shard] AS first_block, held[shard + 1] - held[shard] AS n_blocks)"
    runs_sql = f"filter(transform(sequence(0, {len(shard_ends) - 1}), shard -> {run_sql}), run -> run.n_blocks > 0) AS runs"
    return create_snapshot(allocated.selectExpr("source", runs_sql))


def _compute_apportionment_bounds(
    source_targets: Snapshot, block_words: int, shard_ends: list[int], max_epochs: int
) -> tuple[DataFrame, list[int]]:
    """Compute lower (``sure``) and upper (``most``) bounds on each source's cumulative block count per ``shard``.

    Also return the number of blocks still unallocated at each shard boundary after applying the lower bounds.

    Rounding each source's share of a block total counts its quotients above a common cutoff, and the
    sum differs from that total by at most half a block per source. Two such counts therefore bracket
    a shard boundary. The upper bound only needs to be raised when sources run out of blocks.
    """
    n_blocks_sql = f"(source_size * {max_epochs} + {block_words - 1}) div {block_words} AS n_blocks"
    shard_sql = f"explode(sequence(0, {len(shard_ends) - 1})) AS shard"
    source_shards = source_targets.frame.filter("target > 0").selectExpr(
        "*", n_blocks_sql, shard_sql
    )

    def compute_block_share(block_totals: list[int]) -> Column:
        return F.floor(
            F.least(
                F.col("target")
                / (source_targets.totals["words"] or 1)
                * _lookup_by_shard(block_totals)
                + 0.5,
                "n_blocks",
            )
        )

    margin = source_targets.n_rows // 2 + 2
    lower_totals = [max(end - margin, 0) for end in shard_ends]
    upper_totals = [end + margin for end in shard_ends]
    while True:
        bounds = source_shards.withColumns(
            {
                "sure": compute_block_share(lower_totals),
                "most": compute_block_share(upper_totals),
            }
        )
        shard_totals = sorted(
            bounds.groupBy("shard").agg(F.sum("sure"), F.sum("most")).collect()
        )
        underfilled_shards = [
            shard for shard, _, upper in shard_totals if upper < shard_ends[shard]
        ]
        if not underfilled_shards:
            return bounds, [
                shard_ends[shard] - lower for shard, lower, _ in shard_totals
            ]
        for shard in underfilled_shards:
            upper_totals[shard] += 3 * (upper_totals[shard] - shard_ends[shard])


def _lookup_by_shard(values: list[int]) -> Column:
    return constant(values, "array<long>")[F.col("shard")]
