"""Load scraped or exported CSV files into a table, using either a declared layout or the file headers."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import quoted
from effectframe.operators.columns import coerce_numeric, make_unique_name
from effectframe.operators.ordering import add_row_numbers_from_runs
from effectframe.sales.staging import CHART_CSV, ROW_ID, stage
from effectframe.sources.csv_files import SPLIT_COLUMNS, add_file_names, scan_lines
from effectframe.sources.csv_headers import parse_by_header
from effectframe.sources.csv_lines import (
    RECORD,
    WELL_FORMED_KINDS,
    CsvLayout,
    select_rejected_lines,
    classify_value,
)
from effectframe.sources.store import TableStore, scratch_scope


def ingest_csv(
    csv_dir: str, output: TableStore, layout: CsvLayout = CHART_CSV
) -> DataFrame:
    """Write the ``staged`` and ``quarantine`` tables, and return the staged listings.

    The files have no primary key, so a surrogate key is assigned once at ingestion, ordered by file name,
    directory and line. Records with no name consume an id and are then quarantined along with malformed
    lines. Extra fields in ``layout`` pass through as strings.
    """
    with scratch_scope(output.spark):
        lines_df = _materialize_lines(
            layout.parse(scan_lines(output.spark, csv_dir)), csv_dir
        )
        recipes = {
            "staged": lambda: stage(_assign_row_ids(lines_df, layout.fields)),
            "quarantine": lambda: select_rejected_lines(lines_df),
        }
        return output.write_all(recipes)["staged"]


def load_by_header(
    csv_dir: str, output: TableStore, multiline: bool = False
) -> DataFrame:
    """Write ``records`` and ``quarantine`` from files with arbitrary columns in any order, and return ``records``.

    Every file must have a ``name`` column. The schema is the union of all files' columns, with null where
    a file lacks one. Row ids are assigned as in ``ingest_csv``, but records with no name are kept. A column
    is inferred as numeric unless any file has a text value in it. An existing ``row_id`` column is
    renamed by adding an underscore.

    With ``multiline``, quoted fields may span lines. Leave it disabled for scraped files, where a line
    truncated inside quotes would cause the following lines to be quarantined too.
    """
    with scratch_scope(output.spark):
        parsed_df, columns = parse_by_header(output.spark, csv_dir, "name", multiline)
        lines_df = _materialize_lines(parsed_df, csv_dir)
        columns = {
            make_unique_name(name, columns) if name == ROW_ID else name: field
            for name, field in columns.items()
        }
        return _write_records(
            lines_df, _assign_row_ids(lines_df, columns.values()), columns, output
        )


def load_exported_csv(csv_dir: str, output: TableStore) -> DataFrame:
    """Load exported files like ``load_by_header``, using their existing ``row_id`` and allowing multiline fields.

    No other column is required. Ids are preserved exactly, including duplicates, and records whose id
    is not a 64-bit integer are quarantined. Files of any size are read in parallel.
    """
    with scratch_scope(output.spark):
        parsed_df, columns = parse_by_header(
            output.spark, csv_dir, ROW_ID, multiline=True, is_keyed=True
        )
        lines_df = _materialize_lines(parsed_df, csv_dir)
        row_id = F.col(columns.pop(ROW_ID)) if columns else F.lit(None)
        records_df = lines_df.filter(F.col("kind") == RECORD).withColumn(
            ROW_ID, row_id.cast("long")
        )
        return _write_records(lines_df, records_df, columns, output)


def _write_records(
    lines_df: DataFrame,
    records_df: DataFrame,
    columns: Mapping[str, str],
    output: TableStore,
) -> DataFrame:
    """Write ``records`` with header names and inferred types, and write rejected lines to ``quarantine``."""
    fields = list(columns.values())

    def build_typed_records() -> DataFrame:
        has_text_expr = F.array(
            *(F.bool_or(classify_value(F.col(field)) == "text") for field in fields)
        )
        text_flags = lines_df.agg(has_text_expr).first()[0] if fields else []
        numeric_fields = [
            field for field, has_text in zip(fields, text_flags) if not has_text
        ]
        return coerce_numeric(records_df.select(ROW_ID, *fields), numeric_fields).toDF(
            ROW_ID, *columns
        )

    return output.write_all(
        {
            "records": build_typed_records,
            "quarantine": lambda: select_rejected_lines(lines_df),
        }
    )["records"]


def _materialize_lines(parsed_df: DataFrame, csv_dir: str) -> DataFrame:
    """Write parsed lines to a scratch table so that downstream steps benefit from column pruning."""
    # The id only increments on rows where it is evaluated, so records within a file split get consecutive positions.
    position = F.when(
        F.col("kind").isin(*WELL_FORMED_KINDS), F.monotonically_increasing_id()
    )
    materialized_df = TableStore.scratch(parsed_df.sparkSession, "lines").write(
        "lines", parsed_df.withColumn(ROW_ID, position)
    )
    return add_file_names(materialized_df, csv_dir)


def _assign_row_ids(lines_df: DataFrame, fields: Collection[str]) -> DataFrame:
    return add_row_numbers_from_runs(
        lines_df.filter(F.col(ROW_ID).isNotNull()), SPLIT_COLUMNS, ROW_ID
    ).select(ROW_ID, *map(quoted, fields))
