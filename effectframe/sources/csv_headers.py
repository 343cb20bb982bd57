"""Map CSV fields to columns using each file's own header, without a predefined schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectframe.functions.literals import constant
from effectframe.functions.numeric import INTEGER_PATTERN
from effectframe.operators.columns import once
from effectframe.operators.joins import join_lookup
from effectframe.operators.snapshot import Snapshot, create_snapshot
from effectframe.sources import csv_lines
from effectframe.sources.csv_files import SPLIT_COLUMNS, add_file_names, scan_lines
from effectframe.sources.csv_lines import (
    LINE,
    MISSING,
    count_fields,
    is_blank,
    split_fields,
    split_record,
)
from effectframe.sources.csv_records import scan_records

# Maximum number of distinct column names across all files in one load.
MAX_COLUMNS = 2000


def parse_by_header(
    spark: SparkSession,
    csv_dir: str,
    required_column: str,
    multiline: bool = False,
    is_keyed: bool = False,
) -> tuple[DataFrame, dict[str, str]]:
    """Parse a directory's non-blank lines and return them with a mapping from header name to output column.

    A file's header is its first non-blank line. Header names are trimmed and lowercased, and must be
    unique, non-empty and include ``required_column``; otherwise every line in the file gets the ``kind``
    ``no_header``. Records are the remaining correctly quoted lines with a matching field count, excluding
    repeated headers. Their fields are parsed into string columns; all other lines keep their raw text.

    With ``multiline``, lines spanned by a quoted field are treated as one. With ``is_keyed``, a
    record's ``required_column`` must be a 64-bit integer. Without it, each split's lines stay in
    one partition and in file order, so they can be assigned row numbers.
    """
    if multiline:
        lines_df = scan_records(spark, csv_dir).filter(~is_blank(F.col(LINE)))
    else:
        lines_df = scan_lines(spark, csv_dir).filter(~is_blank(F.col(LINE)))
        lines_df = lines_df.withColumns(
            {"line_no": F.monotonically_increasing_id(), "is_whole": F.lit(True)}
        )
    headers = _extract_headers(lines_df, required_column)
    names = _collect_header_names(add_file_names(headers.frame, csv_dir))
    positions = F.transform(
        constant(names, "array<string>"),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    layouts = create_snapshot(
        headers.frame.withColumns(
            {"slots": positions, "width": F.array_size("names")}
        ).drop("names")
    )
    joined_df = join_lookup(lines_df, layouts, ["file_key"], weight="n_file_lines")
    if not is_keyed and (multiline or not layouts.is_small):
        joined_df = joined_df.repartition(*SPLIT_COLUMNS[1:]).sortWithinPartitions(
            *SPLIT_COLUMNS[1:], "line_no"
        )

    line = F.col(LINE)
    n_fields = F.col("n_fields")
    is_record = F.col("kind") == csv_lines.RECORD
    kind = (
        F.when(F.isnull("width"), csv_lines.NO_HEADER)
        .when(line == F.col("header"), csv_lines.HEADER)
        .when(n_fields.isNull(), csv_lines.QUOTING)
        .when(n_fields < F.col("width"), csv_lines.TOO_FEW)
        .when(n_fields > F.col("width"), csv_lines.TOO_MANY)
        .otherwise(csv_lines.RECORD)
    )
    parsed_df = joined_df.withColumn(
        "n_fields", once(F.when(F.col("is_whole"), count_fields(line)))
    ).withColumn("kind", kind)
    parsed_df = parsed_df.withColumn(
        "texts",
        once(
            F.when(is_record, split_record(line) if multiline else split_fields(line))
        ),
    )
    if is_keyed and names:
        key = F.expr(f"get(texts, slots[{names.index(required_column)}])")
        is_integer = key.rlike(INTEGER_PATTERN) & key.try_cast("long").isNotNull()
        parsed_df = parsed_df.withColumn(
            "kind",
            F.when(is_record & ~is_integer, csv_lines.BAD_ID).otherwise(F.col("kind")),
        )
        parsed_df = parsed_df.withColumn(
            "texts", once(F.when(is_record, F.col("texts")))
        )
    column_map = {name: f"field_{i}" for i, name in enumerate(names)}
    fields = (
        F.expr(f"nullif(get(texts, slots[{i}]), '{MISSING}') AS {column_map[name]}")
        for i, name in enumerate(names)
    )
    return (
        parsed_df.select(
            *SPLIT_COLUMNS[1:],
            "kind",
            "n_fields",
            F.when(~is_record, line).alias(LINE),
            *fields,
        ),
        column_map,
    )


def _extract_headers(lines_df: DataFrame, required_column: str) -> Snapshot:
    """Return each file's ``header`` line and its parsed ``names``, which are null if the header is invalid."""
    files_df = _get_first_lines(lines_df)
    header = F.col("header")
    names = F.col("names")
    n_distinct_names = F.size(F.array_remove(F.array_distinct(names), ""))
    is_valid = (n_distinct_names == count_fields(header)) & F.array_contains(
        names, required_column
    )
    headers_df = files_df.withColumn(
        "names", F.transform(split_record(header), lambda name: F.lower(F.trim(name)))
    )
    return create_snapshot(headers_df.withColumn("names", F.when(is_valid, names)))


def _get_first_lines(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line as ``header`` and its line count as ``n_file_lines``."""
    # Spark falls back to a sort-based aggregate when the buffer holds strings. To avoid sorting all lines,
    # find each first line's hash, then run the string aggregate only on lines matching those hashes.
    hashed_df = lines_df.withColumn("hash", F.xxhash64(LINE))
    splits_df = hashed_df.groupBy(*SPLIT_COLUMNS[1:]).agg(
        F.expr("min_by(hash, line_no) AS hash"), F.expr("count(*) AS n_lines")
    )
    first_hash = F.expr("min_by(hash, struct(part_no, byte_offset)) AS hash")
    file_stats = create_snapshot(
        splits_df.groupBy("file_key").agg(
            first_hash, F.sum("n_lines").alias("n_file_lines")
        )
    )
    candidates_df = join_lookup(
        hashed_df,
        file_stats.derive(file_stats.frame.select("hash").distinct()),
        ["hash"],
        "left_semi",
    )
    first_line = F.min_by(LINE, F.struct("part_no", "byte_offset", "line_no")).alias(
        "header"
    )
    return (
        candidates_df.groupBy("file_key")
        .agg(first_line)
        .join(file_stats.frame.drop("hash"), "file_key")
    )


def _collect_header_names(headers_df: DataFrame) -> list[str]:
    """Collect the distinct column names in order of first occurrence, with files sorted by name."""
    exploded_df = headers_df.selectExpr(
        "file_name", "posexplode(names) AS (slot, name)"
    )
    first_seen_df = exploded_df.groupBy("name").agg(
        F.expr("min(struct(file_name, slot)) AS first")
    )
    names = [
        row.name for row in first_seen_df.orderBy("first", "name").take(MAX_COLUMNS + 1)
    ]
    if len(names) > MAX_COLUMNS:
        raise ValueError(f"The headers name more than {MAX_COLUMNS} different columns.")
    return names
