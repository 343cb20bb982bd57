"""Select, convert and reshape multiple columns at once. None of these operations trigger a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from effectframe.functions.literals import quoted
from effectframe.functions.numeric import finite, round_half_even, to_number


def get_numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def make_unique_name(name: str, existing_names: Collection[str]) -> str:
    """Append underscores to ``name`` until it differs from all ``existing_names``, ignoring case."""
    while name.lower() in map(str.lower, existing_names):
        name += "_"
    return name


def nullify_non_finite(
    df: DataFrame, subset: Collection[str] | None = None
) -> DataFrame:
    """Replace NaN and infinite values with null in all double columns, or only those in ``subset``."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        {
            name: finite(F.col(quoted(name)))
            for name in double_columns
            if subset is None or name in subset
        }
    )


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], rounded: Collection[str] = ()
) -> DataFrame:
    """Convert ``columns`` to finite doubles or null, and round those in ``rounded`` half to even."""
    converted = {}
    for name in columns:
        numeric_col = to_number(F.col(quoted(name)), df.schema[name].dataType)
        converted[name] = (
            round_half_even(numeric_col) if name in rounded else numeric_col
        )
    return df.withColumns(converted)


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: ``id_columns``, ``column_name`` and a double ``value``."""
    unpivoted_df = df.unpivot(
        list(id_columns), list(map(quoted, columns)), "column_name", "value"
    )
    return unpivoted_df.withColumn("value", F.expr("double(value)"))


def group_columns_by_type(df: DataFrame, key: str) -> DataFrame:
    """Select ``key`` with arrays of the double (``numbers``) and string (``texts``) columns, ordered by column name."""
    fields = sorted(df.dtypes)
    array_columns = (
        F.array(
            *(quoted(name) for name, field_type in fields if field_type == data_type)
        )
        .cast(f"array<{data_type}>")
        .alias(label)
        for label, data_type in {"numbers": "double", "texts": "string"}.items()
    )
    return df.select(key, *array_columns)


def once(value: Column) -> Column:
    """Wrap the value in a one-row generator so Spark does not inline it into every filter or lambda that uses it."""
    return F.explode(F.array(value))


def explode_labelled_rows(
    label_column: str, rows: Mapping[str, Sequence[Column]]
) -> Column:
    """Return a generator that emits one row per entry: the key in ``label_column``, followed by its aliased columns."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(key).alias(label_column), *row)
                for key, row in rows.items()
            )
        )
    )
