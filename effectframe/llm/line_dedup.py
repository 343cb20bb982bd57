"""Remove boilerplate lines, such as menus and licence notices, that appear in many documents.

Lines are reduced to 128-bit hashes before any shuffle, and only the positions of the lines to drop
are joined back to each document. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.llm.support.rows import (
    DOC_KEY_COLUMNS,
    left_join_on_doc_key,
    pack_documents,
    unpack_columns,
)
from effectframe.llm.support.workspace import Workspace
from effectframe.operators.columns import once
from effectframe.operators.joins import join_lookup
from effectframe.operators.snapshot import create_snapshot

_HASH_COLUMNS = ["high", "low"]


def normalise_line(line: Column) -> Column:
    """Return a line's deduplication key by trimming ASCII whitespace and lowercasing A to Z."""
    return F.translate(
        F.btrim(line, F.lit(string.whitespace)),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def remove_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop every line whose ``normalise_line`` key occurs in at least ``min_documents`` documents.

    Adds ``n_lines`` (the original line count), ``dropped_lines`` (sorted zero-based positions) and
    ``kept_text`` (the remaining lines, unchanged and joined by newlines). Lines whose key is shorter
    than ``min_chars`` code points are always kept, so blank lines are kept by default.

    A null or empty text is treated as one empty line, and its ``kept_text`` is empty. Texts are never
    truncated, and the cost is linear in their length. A line counts once per document, even if it is
    repeated there. Ids are integers or null; rows with the same id and text count as one document, but
    all are returned. Output columns overwrite input columns of the same name, other columns pass
    through, and empty input gives empty output.
    """
    if min_documents < 1 or min_chars < 0:
        raise ValueError("min_documents must be positive, and min_chars not negative.")
    packed_docs = pack_documents(docs, id_column, text_column)
    lines = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")

    with Workspace(docs.sparkSession, "line-dedup") as workspace:
        line_hashes = workspace.store(
            _hash_lines(
                packed_docs.select(
                    *DOC_KEY_COLUMNS, F.posexplode(lines).alias("position", "line")
                ),
                min_chars,
            )
        )
        line_counts = line_hashes.groupBy(*_HASH_COLUMNS).agg(
            F.count_distinct(*DOC_KEY_COLUMNS).alias("n_documents"),
            F.count("*").alias("n"),
        )
        common_hashes = create_snapshot(
            line_counts.filter(F.col("n_documents") >= min_documents).drop(
                "n_documents"
            )
        )
        lines_to_drop = join_lookup(
            line_hashes, common_hashes, _HASH_COLUMNS, "inner", weight="n"
        )
        dropped_by_doc = workspace.keep(
            lines_to_drop.groupBy(*DOC_KEY_COLUMNS).agg(
                F.sort_array(F.collect_set("position")).alias("dropped")
            )
        )

    dropped_positions = F.coalesce("dropped", F.array().cast("array<int>"))
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_positions
    )
    # Avoid a broadcast join: the dropped positions grow with the corpus and compress well, so their file size is misleading.
    return unpack_columns(
        left_join_on_doc_key(packed_docs, dropped_by_doc.hint("merge")).withColumn(
            "lines", once(lines)
        ),
        n_lines=F.size("lines").cast("long"),
        dropped_lines=dropped_positions,
        kept_text=F.array_join(
            F.transform(kept_positions, lambda position: F.col("lines")[position]), "\n"
        ),
    )


def _hash_lines(lines: DataFrame, min_chars: int) -> DataFrame:
    keyed_lines = lines.withColumn("key", once(normalise_line(F.col("line")))).filter(
        F.length("key") >= min_chars
    )
    return keyed_lines.select(
        *DOC_KEY_COLUMNS,
        "position",
        *(F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS),
    )
