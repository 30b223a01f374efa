import duckdb
import pyarrow as pa
import pytest

from millrace.llm import queries, queries_sql
from tests.compare import assert_rows, collect_rows

QUERIES = [
    (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
    (queries.host_quality_verdicts, queries_sql.HOST_QUALITY_VERDICTS),
]


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_sql(spark, sample_tables, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(sql))
    actual = query(spark, sample_tables).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, collect_rows(expected))
