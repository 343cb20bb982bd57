"""Read CSV directories line by line, restore them from an archive, and export DataFrames to CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from effectframe.functions.literals import quoted
from effectframe.operators.columns import nullify_non_finite
from effectframe.operators.joins import join_lookup
from effectframe.operators.snapshot import create_snapshot
from effectframe.sources.csv_lines import LINE, MISSING
from effectframe.sources.store import path_exists

# These columns identify an input split, which one task reads in file order. Sorting by them puts the
# splits of all files in read order. ``file_key`` distinguishes same-named files in different directories.
SPLIT_COLUMNS = ("file_name", "file_key", "part_no", "byte_offset")

# Index of the original names of restored files. The leading underscore makes the text readers skip it.
_FILE_INDEX_PATH = "_index/names"
_FILE_INDEX_SCHEMA = "file_key string, file_name string, n_lines bigint"

_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": MISSING,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the number of rows per file.
_EXPORT_ROWS_PER_FILE = 1_000_000


def read_lines(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Recursively read all lines of the CSV files in a directory, along with their ``SPLIT_COLUMNS``.

    The directory contains either plain files or the part files written by ``restore_files``.
    """
    return add_file_names(scan_lines(spark, csv_dir), csv_dir)


def stream_lines(
    spark: SparkSession, csv_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read the same lines as ``read_lines``, as a stream that picks up new files."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return add_file_names(_placed(reader.text(csv_dir), csv_dir), csv_dir)


def scan_lines(
    spark: SparkSession, csv_dir: str, separator: str | None = None
) -> DataFrame:
    """Read lines like ``read_lines``, but without ``file_name``.

    Skipping that lookup, which may shuffle, guarantees that each split stays in file order.
    Lines are delimited by ``separator``, or by LF, CR or CRLF by default.
    """
    return _placed(
        spark.read.text(csv_dir, lineSep=separator, recursiveFileLookup=True), csv_dir
    )


def add_file_names(lines_df: DataFrame, csv_dir: str) -> DataFrame:
    """Add ``file_name`` by resolving each row's ``file_key`` to a file in ``csv_dir``."""
    spark = lines_df.sparkSession
    if not path_exists(spark, f"{csv_dir}/{_FILE_INDEX_PATH}"):
        return lines_df.withColumn(
            "file_name", _decode_path(F.substring_index("file_key", "/", -1))
        )
    file_index = create_snapshot(
        spark.read.schema(_FILE_INDEX_SCHEMA).parquet(f"{csv_dir}/{_FILE_INDEX_PATH}")
    )
    return join_lookup(lines_df, file_index, ["file_key"], weight="n_lines").drop(
        "n_lines"
    )


def _placed(text_df: DataFrame, csv_dir: str) -> DataFrame:
    file_key = F.col("_metadata.file_path")
    part_no = F.lit(0)
    if path_exists(text_df.sparkSession, f"{csv_dir}/{_FILE_INDEX_PATH}"):
        file_key = F.substring_index(
            F.substring_index(file_key, "file_key=", -1), "/", 1
        )
        part_no = F.substring_index(
            F.substring_index("_metadata.file_name", "-", 2), "-", -1
        ).cast("int")
    return text_df.select(
        file_key, part_no, "_metadata.file_block_start", "value"
    ).toDF(*SPLIT_COLUMNS[1:], LINE)


def _decode_path(encoded_path: Column) -> Column:
    """Percent-decode a URI path, treating plus signs as literals."""
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def restore_files(archive: DataFrame, path: str) -> None:
    """Restore archived lines (``line_id``, ``file_name``, ``line_text``) to CSV files at a new path.

    Each file becomes a subdirectory of numbered part files, so large files can be written in parallel.
    File names are arbitrary strings, so subdirectories are named by hash and an index stores the names.
    """
    line = F.col(LINE)
    file_key = F.md5("file_name").alias("file_key")
    # Readers strip a byte order mark at the start of a part file, so prepend a blank line to preserve it.
    text = (
        F.when(line.startswith("\ufeff"), F.concat(F.lit("\n"), line))
        .otherwise(line)
        .alias(LINE)
    )
    lines_df = archive.filter(line.isNotNull()).select(file_key, "line_id", text)
    sorted_df = lines_df.repartitionByRange("file_key", "line_id").sortWithinPartitions(
        "file_key", "line_id"
    )
    # Write one part per task and file, so the task number alone determines the part order.
    sorted_df.select("file_key", LINE).write.option("maxRecordsPerFile", 0).partitionBy(
        "file_key"
    ).text(path)
    index_df = archive.groupBy("file_name").agg(F.count(LINE).alias("n_lines"))
    index_df.select(file_key, "file_name", "n_lines").write.parquet(
        f"{path}/{_FILE_INDEX_PATH}"
    )


def to_csv_compatible(df: DataFrame) -> DataFrame:
    """Convert values that CSV cannot represent: nested types to JSON, binary to Base64, NaN and infinity to null."""
    type_encoders = {
        ArrayType: F.to_json,
        MapType: F.to_json,
        StructType: F.to_json,
        BinaryType: F.base64,
    }
    encoders = {
        field.name: type_encoders.get(type(field.dataType)) for field in df.schema
    }
    return nullify_non_finite(df).withColumns(
        {name: encode(quoted(name)) for name, encode in encoders.items() if encode}
    )


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write CSV files with a header, so that ``read_csv`` returns the values of ``to_csv_compatible(df)``.

    Nulls are written as ``NA``, so the literal string ``NA`` is read back as null.
    """
    to_csv_compatible(df).write.options(
        **_EXPORT_OPTIONS, maxRecordsPerFile=_EXPORT_ROWS_PER_FILE
    ).csv(path, mode)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read well-formed CSV files with a header, whose quoted fields may span lines."""
    return (
        spark.read.schema(schema)
        .options(**_EXPORT_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
