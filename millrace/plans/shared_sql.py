"""DuckDB SQL fragments shared by the ``*_sql`` modules. All of their SQL assumes a UTC session time zone."""

from collections.abc import Callable

from pyspark.sql.types import FloatType, LongType, StructType

from millrace.functions.paths import Leaf, leaves
from millrace.plans.support import LISTED_LEAVES
from millrace.schema import EVENT_SCHEMA

STRUCT_KEYS = {
    field.name: field.dataType.names
    for field in EVENT_SCHEMA
    if isinstance(field.dataType, StructType)
}

JSON_OBJECTS_CTE = """
objects AS MATERIALIZED (
    SELECT * FROM stream_records WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
)"""

STREAM_SAMPLES_CTE = """
stream_samples AS (
    SELECT dims['name'] AS stream_name, date_trunc('minute', ts) AS period_start, metric, ts, value
    FROM metric_samples
    WHERE namespace = 'stream' AND isfinite(value) AND cardinality(dims) = 1 AND dims['name'] IS NOT NULL
)"""

JOB_SAMPLES_CTE = """
job_samples AS (
    SELECT dims['name'] AS job_name, date_trunc('minute', ts) AS period_start, metric, ts, value
    FROM metric_samples
    WHERE namespace = 'job' AND isfinite(value) AND cardinality(dims) = 3 AND dims['name'] IS NOT NULL
      AND dims['run_id'] = 'ALL' AND dims['type'] = if(metric = 'stages_completed', 'count', 'gauge')
)"""

IN_TIMESTAMP_RANGE = "BETWEEN 0 AND 253402300799999"


def aggregate_metric(agg_func: str, metric: str) -> str:
    return f"{agg_func}(value) FILTER (metric = '{metric}')"


def json_integer(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT') THEN try_cast({expr}::VARCHAR AS BIGINT) END"


def json_number(expr: str, sql_type: str = "DOUBLE") -> str:
    return f"CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {expr}::VARCHAR::{sql_type} END"


def json_length(expr: str) -> str:
    return (
        f"CASE WHEN json_type({expr}) = 'ARRAY' THEN json_array_length({expr})::INT END"
    )


def payload_leaf(leaf: Leaf) -> str:
    """Return SQL that extracts a declared leaf field from ``payload``, yielding null on a type mismatch."""
    expr = f"json_extract(payload, '$.{leaf.dotted}')"
    if isinstance(leaf.data_type, LongType):
        return json_integer(expr)
    if isinstance(leaf.data_type, FloatType):
        return json_number(expr, "FLOAT")
    return f"json_extract_string(payload, '$.{leaf.dotted}')"


def build_event_select_list(leaf_to_sql: Callable[[Leaf], str]) -> str:
    """Build the SELECT list for an event listing, calling ``leaf_to_sql`` for each declared leaf field."""
    leaf_exprs = {
        "_".join(leaf.path).lower(): leaf_to_sql(leaf) for leaf in leaves(EVENT_SCHEMA)
    }
    listed_columns = [
        f"({leaf_exprs.pop(name)}){'::DOUBLE' * name.startswith('event_')} AS {name}"
        for name in LISTED_LEAVES
    ]
    other_leaves_sql = ", ".join(
        f"coalesce(({expr})::VARCHAR, '<null>')" for expr in leaf_exprs.values()
    )
    return f"{', '.join(listed_columns)}, concat_ws('|', {other_leaves_sql}) AS other_leaves"


def _bad_fields_sql() -> str:
    mismatch_exprs = {
        leaf.dotted: f"({payload_leaf(leaf)}) IS NULL" for leaf in leaves(EVENT_SCHEMA)
    }
    mismatch_exprs |= {
        name: f"json_type(payload, '$.{name}') <> 'OBJECT'" for name in STRUCT_KEYS
    }
    checks = (
        f"if(json_type(payload, '$.{path}') <> 'NULL' AND {mismatch_exprs[path]}, '{path}', NULL)"
        for path in sorted(mismatch_exprs)
    )
    return f"concat_ws(',', {', '.join(checks)})"


VALID_RECORDS_CTE = f"""{JSON_OBJECTS_CTE},
judged AS MATERIALIZED (SELECT *, nullif({_bad_fields_sql()}, '') AS bad_fields FROM objects),
valid AS (SELECT * FROM judged WHERE bad_fields IS NULL)"""

# One row per non-root node of each JSON object, with its dotted path and JSON Pointer.
JSON_NODES_CTE = f"""{JSON_OBJECTS_CTE},
walk(seq_no, path, pointer, node) AS (
    SELECT seq_no, NULL::VARCHAR, '', payload::JSON FROM objects
    UNION ALL
    SELECT seq_no,
           CASE WHEN json_type(node) = 'ARRAY' THEN walk.path || '[]' ELSE concat(walk.path || '.', child.key) END,
           pointer || '/' || replace(replace(child.key, '~', '~0'), '/', '~1'),
           coalesce(child.value, 'null'::JSON)
    FROM (SELECT * FROM walk WHERE json_type(node) IN ('OBJECT', 'ARRAY')) AS walk, json_each(node) AS child
),
nodes AS MATERIALIZED (SELECT *, json_type(node) AS kind FROM walk WHERE path IS NOT NULL)"""
