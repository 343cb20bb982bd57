"""Schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TITLE_FIELDS = {
    name: StringType()
    for name in ("name", "platform", "year_of_release", "genre", "publisher")
}
_SALES_FIELDS = {
    name: DoubleType()
    for name in ("na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales")
}
_REVIEW_FIELDS = {
    "critic_score": LongType(),
    "critic_count": LongType(),
    "user_score": StringType(),
    "user_count": LongType(),
}
_LISTING_FIELDS = _TITLE_FIELDS | _SALES_FIELDS | _REVIEW_FIELDS

# Columns of a chart listing, in the order they appear in the scraped files.
LISTING_COLUMNS = tuple(_LISTING_FIELDS)
SALES_COLUMNS = tuple(_SALES_FIELDS)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    # One row per chart listing (a title on one platform). row_id is unique.
    "game_releases": _build_schema(row_id=LongType(), **_LISTING_FIELDS),
    # Rescrapes of individual listings. Rows with the same scrape_id are duplicates.
    "release_feed": _build_schema(
        scrape_id=LongType(),
        row_id=LongType(),
        scraped_at=TimestampType(),
        sent_at=TimestampType(),
        **_LISTING_FIELDS,
    ),
    # Scraped CSV files, archived line by line. line_id is unique and orders a file's lines.
    "scrape_lines": _build_schema(
        line_id=LongType(), file_name=StringType(), line_text=StringType()
    ),
    # Listings that analysts exclude from training. row_id is not unique.
    "holdout_rows": _build_schema(row_id=LongType(), list_name=StringType()),
    # Listings that have no sales yet. game_id is unique.
    "announced_games": _build_schema(
        game_id=LongType(), **_TITLE_FIELDS, **_REVIEW_FIELDS
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. No file is opened until the table is used."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_validated_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table and validate its columns against the declared schema."""
    return require_columns(spark.read.parquet(table_path(tables_dir, name)), name)


def require_columns(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise if a declared column is missing or mistyped. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[name]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif _type_category(actual_types[field.name]) != _type_category(field.dataType):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise ValueError(f"Not a {name} table: {'; '.join(errors)}.")
    return df


def _type_category(data_type: DataType) -> str:
    return "number" if isinstance(data_type, NumericType) else data_type.typeName()


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file source treats a plain path as a directory. A glob pattern can also match a single file.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(tables_dir))
    return reader.parquet(table_path(escaped_dir, f"{{{name}}}"))
