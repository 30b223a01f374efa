"""DuckDB SQL equivalents of the health queries."""

from millrace.plans.shared_sql import (
    JOB_SAMPLES_CTE,
    STREAM_SAMPLES_CTE,
    aggregate_metric,
)

DASHBOARD_LINES = """
WITH points AS (
    SELECT series_id, dims['name'] AS name, date_trunc('minute', ts) AS period_start, widget,
           CASE WHEN divisor_metric IS NOT NULL THEN 100 * sum(value) FILTER (m.metric = s.metric)
                                                     / nullif(sum(value) FILTER (m.metric = divisor_metric), 0)
                WHEN stat = 'sum' THEN sum(value) WHEN stat = 'avg' THEN avg(value) WHEN stat = 'max' THEN max(value)
           END AS value,
           60 * limit_per_s AS period_limit, threshold
    FROM dashboard_series AS s
    JOIN metric_samples AS m ON m.namespace = s.namespace AND m.metric IN (s.metric, divisor_metric)
    WHERE isfinite(m.value) AND dims['name'] IS NOT NULL
      AND if(metric_type IS NULL, cardinality(dims) = 1,
             cardinality(dims) = 3 AND dims['run_id'] = 'ALL' AND dims['type'] = metric_type)
    GROUP BY 1, 2, 3, widget, stat, divisor_metric, limit_per_s, threshold
)
SELECT * EXCLUDE (threshold), value > coalesce(period_limit, threshold) AS breach FROM points
"""

KEY_SERIES_SAMPLES = """
SELECT namespace, metric, dims['name'] AS name, ts, value
FROM metric_samples
WHERE dims['name'] IS NOT NULL
  AND (namespace = 'stream' AND metric = 'read_lag_ms' AND cardinality(dims) = 1
       OR namespace = 'job' AND cardinality(dims) = 3 AND dims['run_id'] = 'ALL'
          AND (metric = 'heap_all' AND dims['type'] = 'gauge'
               OR metric = 'stages_completed' AND dims['type'] = 'count'))
"""

SERIES_ROLLUP = """
SELECT namespace, metric,
       coalesce(array_to_string(
           list_transform(list_sort(map_entries(dims)), lambda pair: concat(pair.key, '=' || pair.value)), ','), '')
           AS dims_text,
       date_trunc('minute', ts) AS period_start,
       count(*) AS samples, sum(value) AS sum_value, avg(value) AS avg_value, max(value) AS max_value
FROM metric_samples WHERE isfinite(value) GROUP BY 1, 2, 3, 4
"""

READ_RATIO = f"""
WITH {STREAM_SAMPLES_CTE}
SELECT stream_name, period_start, {aggregate_metric("sum", "read_records")} AS read_records,
       {aggregate_metric("sum", "incoming_records")} AS incoming_records, 100 * read_records / nullif(incoming_records, 0) AS read_pct
FROM stream_samples WHERE metric IN ('read_records', 'incoming_records') GROUP BY 1, 2
"""

CAPACITY = f"""
WITH {STREAM_SAMPLES_CTE},
limits(metric, per_s) AS (
    VALUES ('read_bytes', 2097152::BIGINT), ('incoming_bytes', 1048576), ('incoming_records', 1000)
),
totals AS (
    SELECT stream_name, metric, period_start, sum(value) AS total, coalesce(deployments.shards, 1) AS shards,
           coalesce(deployments.shards, 1) * per_s * 60 AS period_limit
    FROM stream_samples JOIN limits USING (metric) LEFT JOIN deployments USING (stream_name)
    GROUP BY ALL
)
SELECT *, 100 * total / nullif(period_limit, 0) AS used_pct, total > period_limit AS over_limit FROM totals
"""

RESOURCE_BREACHES = f"""
WITH {JOB_SAMPLES_CTE}
SELECT job_name, metric, period_start, avg(value) AS avg_value, avg(value) > 0.5 AS breach
FROM job_samples WHERE starts_with(metric, 'heap_') OR starts_with(metric, 'cpu_') GROUP BY 1, 2, 3
"""

JOB_STREAM_HEALTH = f"""
WITH {STREAM_SAMPLES_CTE}, {JOB_SAMPLES_CTE},
vitals AS (
    SELECT stream_name, period_start, job_name, metric, value FROM stream_samples JOIN deployments USING (stream_name)
    WHERE metric IN ('incoming_records', 'read_records', 'read_lag_ms')
    UNION ALL
    SELECT stream_name, period_start, job_name, metric, value FROM job_samples JOIN deployments USING (job_name)
    WHERE metric IN ('cpu_all', 'heap_all', 'storage_write_bytes')
)
SELECT stream_name, period_start, job_name, {aggregate_metric("sum", "incoming_records")} AS incoming_records,
       {aggregate_metric("sum", "read_records")} AS read_records, {aggregate_metric("max", "read_lag_ms")} AS read_lag_ms,
       {aggregate_metric("avg", "cpu_all")} AS cpu_all, {aggregate_metric("avg", "heap_all")} AS heap_all,
       {aggregate_metric("sum", "storage_write_bytes")} AS storage_write_bytes,
       storage_write_bytes / nullif(read_records, 0) AS bytes_per_record
FROM vitals GROUP BY 1, 2, 3
"""

CONSUMER_BACKLOG = f"""
WITH {STREAM_SAMPLES_CTE},
flows AS (
    SELECT stream_name, period_start, coalesce({aggregate_metric("sum", "incoming_records")}, 0) AS incoming_records,
           coalesce({aggregate_metric("sum", "read_records")}, 0) AS read_records
    FROM stream_samples WHERE metric IN ('incoming_records', 'read_records') GROUP BY 1, 2
)
SELECT *, list_reduce(list(incoming_records - read_records) OVER (PARTITION BY stream_name ORDER BY period_start),
                      lambda backlog, change: greatest(backlog + change, 0), 0::DOUBLE) AS backlog
FROM flows
"""

LAG_BREACH_EPISODES = f"""
WITH {STREAM_SAMPLES_CTE},
lags AS (SELECT * FROM stream_samples WHERE metric = 'read_lag_ms'),
breaches AS (
    SELECT *, epoch(period_start) / 60 - dense_rank() OVER (PARTITION BY stream_name ORDER BY period_start) AS episode
    FROM lags WHERE value > 20000
),
episodes AS (
    SELECT stream_name, min(period_start) AS start_ts, max(period_start) + INTERVAL 1 MINUTE AS end_ts,
           count(DISTINCT period_start) AS minutes, max(value) AS peak_lag_ms,
           first(ts ORDER BY value DESC, ts) AS peak_ts
    FROM breaches GROUP BY stream_name, episode
)
SELECT *, EXISTS (SELECT 1 FROM lags WHERE lags.stream_name = e.stream_name AND period_start = end_ts) AS recovered
FROM episodes AS e
"""

METRIC_GAPS = """
WITH occupied AS (
    SELECT DISTINCT dims['name'] AS job_name, date_trunc('minute', ts) AS period_start
    FROM metric_samples WHERE namespace = 'job' AND dims['name'] IS NOT NULL
),
gaps AS (
    SELECT job_name,
           lag(period_start) OVER (PARTITION BY job_name ORDER BY period_start) + INTERVAL 1 MINUTE AS gap_start,
           period_start AS gap_end
    FROM occupied
)
SELECT *, date_diff('minute', gap_start, gap_end) AS minutes FROM gaps WHERE gap_start < gap_end
"""

LATENCY_ANOMALIES = f"""
WITH {STREAM_SAMPLES_CTE},
centred AS (
    SELECT stream_name, metric, ts, value, median(value) OVER (PARTITION BY stream_name, metric) AS baseline
    FROM stream_samples WHERE metric IN ('read_latency_ms', 'put_latency_ms')
),
scaled AS (SELECT *, median(abs(value - baseline)) OVER (PARTITION BY stream_name, metric) AS spread FROM centred)
SELECT *, (value - baseline) / spread AS score FROM scaled WHERE spread > 0 AND value - baseline > 10 * spread
"""
