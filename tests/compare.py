"""Compare results as multisets of rows, tolerating floating-point differences caused by summation order."""

import math

import duckdb
import pyarrow as pa

from millrace.schema import TABLE_SCHEMAS


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def sql_rows(sql, data_dir):
    return collect_rows(run_sql(sql, data_dir))


def collect_rows(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, with timezone-aware timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result, expected):
    actual = sorted(
        result if isinstance(result, list) else collect_rows(result), key=_row_sort_key
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, collect_rows(expected))


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _row_sort_key(row):
    return [
        (
            f"{value + 0.0:.6g}"
            if isinstance(value, float)
            else str(value) + "!" * (value is None)
        )
        for value in row
    ]
