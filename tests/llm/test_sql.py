"""Test queries that have a plain SQL equivalent against that SQL run in DuckDB."""

import duckdb
import pytest

from effectframe.llm import queries, sql
from effectframe.sources.tables import table_path
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
        (queries.repeated_passages, sql.REPEATED_PASSAGES_SQL),
        (queries.common_lines, sql.COMMON_LINES_SQL),
        (queries.source_audit, sql.SOURCE_AUDIT_SQL),
        (queries.embedding_clusters, sql.EMBEDDING_CLUSTERS_SQL),
    ],
    ids=[
        "benchmark_overlap",
        "repeated_passages",
        "common_lines",
        "source_audit",
        "embedding_clusters",
    ],
)
def test_query_matches_reference_sql(spark, medium_tables, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(table_path(medium_tables, name)).create_view(name)
        expected = connection.sql(statement)
        result = query(spark, medium_tables)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
