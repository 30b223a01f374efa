"""DuckDB SQL that computes the expected final state of the streaming tables as batch queries over their full input."""

from millrace.plans.shared_sql import (
    IN_TIMESTAMP_RANGE,
    STREAM_SAMPLES_CTE,
    aggregate_metric,
)

THROTTLED_WINDOWS = f"""
WITH {STREAM_SAMPLES_CTE},
placed AS (SELECT *, period_start - to_minutes(unnest(range(5))) AS window_start FROM stream_samples
           WHERE metric IN ('put_throttled', 'put_total'))
SELECT stream_name, window_start, job_name, shards, {aggregate_metric("sum", "put_throttled")} AS put_throttled,
       {aggregate_metric("sum", "put_total")} AS put_total, 100 * put_throttled / nullif(put_total, 0) AS throttled_pct
FROM placed LEFT JOIN deployments USING (stream_name) GROUP BY 1, 2, 3, 4 HAVING put_throttled > 0
"""

LAG_ALARMS = f"""
WITH {STREAM_SAMPLES_CTE},
periods AS (
    SELECT stream_name, period_start, max(value) AS read_lag_ms, if(max(value) > 20000, 'ALARM', 'OK') AS state
    FROM stream_samples WHERE metric = 'read_lag_ms' GROUP BY 1, 2
),
confirmed AS (SELECT * FROM periods QUALIFY state = lag(state) OVER (PARTITION BY stream_name ORDER BY period_start))
SELECT stream_name, period_start, state, read_lag_ms FROM confirmed
QUALIFY state <> lag(state, 1, 'OK') OVER (PARTITION BY stream_name ORDER BY period_start)
"""

EVENT_COUNTS = f"""
SELECT to_timestamp(timestamp // 60000 * 60) AS period_start, eventtype, count(*) AS events,
       count(*) FILTER (ingestiontimestamp >= (timestamp // 60000 + 1) * 60000) AS late_events
FROM device_events WHERE timestamp {IN_TIMESTAMP_RANGE} GROUP BY 1, 2
"""

DEVICE_STATES = """
SELECT udid, timestamp, eventid, eventtype, firmware, userid
FROM device_events WHERE udid IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY udid
    ORDER BY timestamp DESC, eventid DESC NULLS LAST, eventtype DESC NULLS LAST, firmware DESC NULLS LAST,
             userid DESC NULLS LAST
) = 1
"""

DEVICE_SESSIONS = f"""
WITH spaced AS (
    SELECT udid, timestamp, eventtype, timestamp - lag(timestamp) OVER (PARTITION BY udid ORDER BY timestamp) AS silence
    FROM device_events WHERE udid IS NOT NULL AND timestamp {IN_TIMESTAMP_RANGE}
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 1800000) OVER (PARTITION BY udid ORDER BY timestamp) AS session FROM spaced
)
SELECT udid, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, count(*) AS events,
       count(*) FILTER (eventtype = 'error') AS errors
FROM numbered GROUP BY udid, session
"""
