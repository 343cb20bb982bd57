"""Helpers for preserving input columns through an operator and joining results back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import quoted
from effectframe.operators.joins import IdBitmap

ROW_COLUMN = "row"

# Composite key that identifies a document even with null or duplicate ids: its id (nulls last) and a hash of its text.
DOC_KEY_COLUMNS = ["doc", "variant"]
MAX_DOC_ID = (1 << 63) - 1


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quoted(name))


def utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes."""
    return quoted_col(name).cast("string").cast("binary")


def pack_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in the ``ROW_COLUMN`` struct to avoid name collisions with ``extra_columns``."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def unpack_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the packed columns and append ``results``, dropping any packed column that a result replaces."""
    passthrough_columns = (
        F.col(ROW_COLUMN)[name].alias(name)
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in results
    )
    # Compute the results first, because a name inside a lambda could otherwise resolve to an unpacked column.
    return df.select(
        ROW_COLUMN, *(value.alias(name) for name, value in results.items())
    ).select(*passthrough_columns, *results)


def pack_documents(
    docs: DataFrame, id_column: str, text_column: str, **extra_columns: Column
) -> DataFrame:
    """Apply ``pack_columns``, adding each document's ``DOC_KEY_COLUMNS`` and its ``text`` as UTF-8 bytes."""
    doc_id = F.coalesce(quoted_col(id_column).cast("long"), F.lit(MAX_DOC_ID))
    return pack_columns(
        docs,
        doc=doc_id,
        variant=F.xxhash64(utf8_bytes(text_column)),
        text=utf8_bytes(text_column),
        **extra_columns,
    )


def select_texts_for_join(documents: DataFrame, other: DataFrame) -> DataFrame:
    """Deduplicate on ``DOC_KEY_COLUMNS`` for a join. If ``other`` has few ids, only those documents are shuffled."""
    ids = IdBitmap(other, "doc")
    return (ids.listed(documents) if ids.is_small else documents).dropDuplicates(
        DOC_KEY_COLUMNS
    )


def left_join_on_doc_key(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join on ``DOC_KEY_COLUMNS``. If ``results`` has few ids, only those documents are shuffled."""
    ids = IdBitmap(results, "doc")
    if not ids.is_small:
        return documents.join(results, DOC_KEY_COLUMNS, "left")
    return (
        ids.listed(documents)
        .join(results, DOC_KEY_COLUMNS, "left")
        .unionByName(ids.unlisted(documents), allowMissingColumns=True)
    )
