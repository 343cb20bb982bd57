"""Validate and parse CSV text one line at a time.

Scraped files contain truncated lines, stray quotes, error pages and repeated headers. Spark's CSV
reader parses such lines on a best-effort basis, and in ``from_csv`` a line that starts with a byte
order mark corrupts the lines after it. This module matches lines against the strict format instead.
Each line is parsed independently, which also keeps large files splittable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import quoted
from effectframe.functions.numeric import NUMBER_PATTERN, INTEGER_PATTERN
from effectframe.operators.columns import coerce_numeric, once
from effectframe.operators.joins import fill_missing_groups

LINE = "line_text"

# Null marker. An empty field is an empty string, not a null.
MISSING = "NA"

# Line classifications, stored in the ``kind`` column.
BLANK = "blank"
HEADER = "header"
RECORD = "record"
NO_NAME = "no_name"
BAD_ID = "bad_id"
QUOTING = "quoting"
TOO_FEW = "too_few"
TOO_MANY = "too_many"
NO_HEADER = "no_header"
WELL_FORMED_KINDS = (RECORD, NO_NAME)
MALFORMED_KINDS = (QUOTING, TOO_FEW, TOO_MANY)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_QUOTED = r'(?:"[^"]*+")++'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_UNCLOSED_QUOTE_LINE = rf'\A(?:{_FIELD},)*+"(?:[^"]++|"")*+\z'

# Captures one field without its outer quotes. Expects a correctly quoted line with a comma appended.
_FIELD_CONTENT = r'"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?+,'

_VALUE_KINDS = ("missing", "whole", "decimal", "text")


@dataclass(frozen=True)
class CsvLayout:
    """The declared fields and header prefix of a CSV file. The first field is the record's name.

    The parsing methods accept any DataFrame with raw text in the ``LINE`` column and preserve its other columns.
    """

    fields: Sequence[str]
    header_prefix: str

    def __post_init__(self) -> None:
        if len({name.lower() for name in self.fields}) < len(self.fields):
            raise ValueError(
                f"Every field needs a name of its own, got {list(self.fields)}."
            )

    def with_extra_fields(self, *names: str) -> CsvLayout:
        """Return a copy of this layout with additional fields appended."""
        return replace(self, fields=(*self.fields, *names))

    def classify(self, lines_df: DataFrame) -> DataFrame:
        """Add each line's ``kind`` and ``n_fields``. The field count is null if the quoting is malformed."""
        line, n_fields = F.col(LINE), F.col("n_fields")
        kind = (
            F.when(is_blank(line), BLANK)
            .when(line.startswith(self.header_prefix), HEADER)
            .when(n_fields.isNull(), QUOTING)
            .when(n_fields < len(self.fields), TOO_FEW)
            .when(n_fields > len(self.fields), TOO_MANY)
            .when(
                line.startswith(f"{MISSING},") | line.startswith(f'"{MISSING}",'),
                NO_NAME,
            )
            .otherwise(RECORD)
        )
        return lines_df.withColumn("n_fields", once(count_fields(line))).withColumn(
            "kind", kind
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Classify and parse lines in one pass. Named records get null raw text; other lines get null fields."""
        field_values = F.when(F.col("kind") == RECORD, split_fields(F.col(LINE)))
        parsed_df = self._with_fields(
            self.classify(lines_df).withColumn("_texts", once(field_values))
        )
        return parsed_df.withColumn(LINE, F.when(F.col("kind") != RECORD, F.col(LINE)))

    def records(self, lines_df: DataFrame) -> DataFrame:
        """Parse well-formed lines into field columns, including records without a name."""
        return self._with_fields(self._split_records(lines_df))

    def rejects(self, lines_df: DataFrame) -> DataFrame:
        """Return the rejected lines with their ``reason`` and ``n_fields``."""
        return select_rejected_lines(self.classify(lines_df), lines_df.columns)

    def infer_types(self, lines_df: DataFrame) -> DataFrame:
        """Count each field's missing, integer, decimal and text values, and infer the narrowest type that fits all."""
        counts_df = (
            self._split_records(lines_df)
            .selectExpr("posexplode(_texts) AS (slot, text)")
            .select(
                F.expr("slot + 1 AS column_no"),
                classify_value(F.col("text")).alias("kind"),
            )
            .groupBy("column_no")
            .agg(
                *(
                    F.expr(f"count_if(kind = '{kind}') AS n_{kind}")
                    for kind in _VALUE_KINDS
                )
            )
        )
        declared_columns = [
            {"column_no": i, "column_name": name}
            for i, name in enumerate(self.fields, start=1)
        ]
        profile_df = fill_missing_groups(
            counts_df,
            ["column_no"],
            declared_columns,
            "column_no int, column_name string",
        ).fillna(0)
        when_clauses = " ".join(
            f"WHEN n_{kind} > 0 THEN '{kind}'" for kind in reversed(_VALUE_KINDS[1:])
        )
        return profile_df.withColumn(
            "inferred_type", F.expr(f"CASE {when_clauses} ELSE 'unknown' END")
        )

    def typed_records(self, lines_df: DataFrame) -> DataFrame:
        """Return ``records`` with inferred types, casting fields that have no text values to numbers."""
        numeric_columns = [
            row.column_name
            for row in self.infer_types(lines_df).collect()
            if row.inferred_type != "text"
        ]
        return coerce_numeric(self.records(lines_df), numeric_columns)

    def _with_fields(self, tokenized_df: DataFrame) -> DataFrame:
        quoted_names = map(quoted, self.fields)
        field_exprs = (
            f"nullif(get(_texts, {i}), '{MISSING}') AS {name}"
            for i, name in enumerate(quoted_names)
        )
        return tokenized_df.selectExpr("*", *field_exprs).drop("_texts")

    def _split_records(self, lines_df: DataFrame) -> DataFrame:
        well_formed_df = self.classify(lines_df).filter(
            F.col("kind").isin(*WELL_FORMED_KINDS)
        )
        return well_formed_df.withColumn(
            "_texts", once(split_fields(F.col(LINE)))
        ).drop(LINE, "kind", "n_fields")


def select_rejected_lines(
    classified_df: DataFrame, columns: Sequence[str] = ("file_name", LINE)
) -> DataFrame:
    """Filter classified lines to the rejected ones and select ``columns``, ``reason`` and ``n_fields``."""
    rejected_df = classified_df.filter(
        F.col("kind").isin(*MALFORMED_KINDS, NO_NAME, NO_HEADER, BAD_ID)
    )
    return rejected_df.select(*columns, F.expr("kind AS reason"), "n_fields")


def is_blank(line: Column) -> Column:
    """Return whether a line is null, empty or all spaces."""
    return line.isNull() | (F.trim(line) == "")


def count_fields(line: Column) -> Column:
    """Return the number of fields in a line, or null if its quoting is malformed."""
    return F.when(~line.contains('"'), _count_unquoted_fields(line)).when(
        line.rlike(_WELL_QUOTED_LINE),
        _count_unquoted_fields(F.regexp_replace(line, _QUOTED, "")),
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line is correctly quoted except for a missing closing quote on its last field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_LINE)


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into an array of unquoted fields."""
    # A single line contains no newline, so a newline can safely replace the commas outside quotes.
    delimited = F.regexp_replace(F.concat(line, F.lit(",")), _FIELD_CONTENT, "\n$1")
    unescaped = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unescaped, "\n")).otherwise(
        F.split(line, ",")
    )


def split_record(record: Column) -> Column:
    """Split a record like ``split_fields``, allowing newlines inside quoted fields."""
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_CONTENT))
    unescaped = F.transform(
        fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(record.contains("\n"), unescaped).otherwise(split_fields(record))


def _count_unquoted_fields(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def classify_value(value: Column) -> Column:
    """Classify a value as ``missing``, ``whole`` (integer), ``decimal`` or ``text``, ignoring surrounding spaces."""
    return (
        F.when(value.isNull() | F.trim(value).isin("", MISSING), "missing")
        .when(value.rlike(INTEGER_PATTERN), "whole")
        .when(value.rlike(NUMBER_PATTERN), "decimal")
        .otherwise("text")
    )
