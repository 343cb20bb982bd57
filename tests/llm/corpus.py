"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' temporary columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row",
    "doc",
    "variant",
    "spans",
    "node",
    "count",
    "start",
    "weight",
    "draw",
    "_salt",
    "_stretch",
    "a.b",
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so it can be read without a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def random_text(seed: int, n_words: int) -> str:
    """Generate a deterministic sequence of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(32):x}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with temporary columns and with ``output_columns``."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CLASHING_COLUMNS, *output_columns)),
    )


def assert_clashing_columns_survive(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    rows = result.collect()
    assert rows and all(
        row.asDict()[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def assert_no_python_udfs(result: DataFrame) -> None:
    """Assert that the physical plan runs no Python code on the executors."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InPandas|InArrow|PythonUDF", plan)
