"""DuckDB SQL equivalents of the health widget queries."""

from millrace.plans.shared_sql import (
    JOB_SAMPLES_CTE,
    STREAM_SAMPLES_CTE,
    aggregate_metric,
)


def _widget_sql(namespace: str, derived_columns: str = "", **stats: str) -> str:
    agg_columns = ", ".join(
        f"{aggregate_metric(stat, metric)} AS {metric}"
        for metric, stat in stats.items()
    )
    return f"""
    WITH {JOB_SAMPLES_CTE if namespace == "job" else STREAM_SAMPLES_CTE}
    SELECT *, {derived_columns} FROM (
        SELECT {namespace}_name, period_start, {agg_columns}
        FROM {namespace}_samples WHERE metric IN {list(stats)} GROUP BY 1, 2
    )"""


def _resource_usage_sql(resource: str) -> str:
    processes = ("driver", "all", "executor_1")
    breach_columns = ", ".join(
        f"{resource}_{process} > 0.5 AS {process}_breach" for process in processes
    )
    return _widget_sql(
        "job",
        breach_columns,
        **{f"{resource}_{process}": "avg" for process in processes},
    )


def _limit_check_sql(metric: str, limit: int) -> str:
    return _widget_sql(
        "stream",
        f"{limit}::BIGINT AS period_limit, {metric} > {limit} AS over_limit",
        **{metric: "sum"},
    )


def _put_percentage_sql(metric: str, alias: str) -> str:
    return _widget_sql(
        "stream",
        f"100 * {metric} / nullif(put_total, 0) AS {alias}",
        **{metric: "sum", "put_total": "sum"},
    )


JOB_DATA_MOVEMENT = _widget_sql(
    "job", storage_read_bytes="sum", storage_write_bytes="sum"
)
JOB_MEMORY = _resource_usage_sql("heap")
JOB_CPU = _resource_usage_sql("cpu")
JOB_EXECUTORS = _widget_sql(
    "job",
    "executors_active > 1 AS active_breach, executors_needed > 1 AS needed_breach",
    executors_active="avg",
    stages_completed="sum",
    executors_needed="max",
)
READ_BYTES = _limit_check_sql("read_bytes", 125_829_120)
READ_LAG = _widget_sql("stream", read_lag_ms="max")
READ_LATENCY = _widget_sql("stream", read_latency_ms="avg")
READ_RECORDS = _widget_sql("stream", read_records="sum")
READ_SUCCESS = _widget_sql("stream", read_success="avg")
READ_EXCEEDED = _widget_sql("stream", read_exceeded="avg")
INCOMING_BYTES = _limit_check_sql("incoming_bytes", 62_914_560)
INCOMING_RECORDS = _limit_check_sql("incoming_records", 60_000)
PUT_BYTES = _widget_sql("stream", put_bytes="sum")
PUT_LATENCY = _widget_sql("stream", put_latency_ms="avg")
WRITE_EXCEEDED = _widget_sql("stream", write_exceeded="avg")
PUT_SUCCESS_PCT = _put_percentage_sql("put_successful", "put_success_pct")
PUT_FAILED_PCT = _put_percentage_sql("put_failed", "put_failed_pct")
PUT_THROTTLED_PCT = _put_percentage_sql("put_throttled", "put_throttled_pct")
