"""DuckDB SQL equivalents of the load trial and batch queries."""

from millrace.plans.shared_sql import (
    JOB_SAMPLES_CTE,
    STREAM_SAMPLES_CTE,
    aggregate_metric,
)

_STEPS_CTE = """
steps AS (
    SELECT stream_name, rate, count(DISTINCT producer) AS producers, rate * count(DISTINCT producer) AS offered_rate,
           bool_or(status <> 'SUCCESS') AS failed, min(start_ts) AS start_ts, max(end_ts) AS end_ts
    FROM load_runs GROUP BY 1, 2
)"""

_REPORT_CTE = f"""{STREAM_SAMPLES_CTE}, {_STEPS_CTE},
report AS (
    SELECT steps.*, {aggregate_metric("sum", "read_records")} / epoch(end_ts - start_ts) AS read_per_s,
           {aggregate_metric("max", "read_lag_ms")} AS worst_lag_ms,
           100 * {aggregate_metric("sum", "put_throttled")} / nullif({aggregate_metric("sum", "put_total")}, 0) AS throttled_pct
    FROM steps LEFT JOIN stream_samples AS s ON s.stream_name = steps.stream_name AND ts >= start_ts AND ts < end_ts
    GROUP BY 1, 2, 3, 4, 5, 6, 7
)"""

_SUSTAINED_CTE = f"""{_REPORT_CTE},
judged AS (SELECT * FROM report WHERE rate > 0 AND NOT failed AND worst_lag_ms IS NOT NULL),
breaches AS (SELECT stream_name, min(offered_rate) AS breach FROM judged WHERE worst_lag_ms > 20000 GROUP BY 1),
sustained AS (
    SELECT stream_name, count(rate) AS judged_steps, min(breach) AS first_breach_rate,
           max(offered_rate) FILTER (breach IS NULL OR offered_rate < breach) AS sustained_rate
    FROM (SELECT DISTINCT stream_name FROM load_runs)
    LEFT JOIN judged USING (stream_name) LEFT JOIN breaches USING (stream_name)
    GROUP BY 1
)"""

_BATCHES_CTE = "batches AS (SELECT DISTINCT ON (job_name, run_id, batch_id) *, timing.total_ms FROM batch_progress)"

RUN_REPORT = f"WITH {_REPORT_CTE} SELECT * FROM report"

SUSTAINED_RATE = f"WITH {_SUSTAINED_CTE} SELECT * FROM sustained"

WORKER_SCALING = f"""
WITH {_SUSTAINED_CTE}
SELECT script, workers, count(*) AS trials, count(sustained_rate) AS rated, min(sustained_rate) AS min_rate,
       median(sustained_rate) AS median_rate, max(sustained_rate) AS max_rate,
       median(sustained_rate) / nullif(workers, 0) AS rate_per_worker
FROM deployments LEFT JOIN sustained USING (stream_name) GROUP BY 1, 2
"""

STEP_RESOURCES = f"""
WITH {JOB_SAMPLES_CTE}, {_STEPS_CTE}
SELECT stream_name, rate, d.job_name, workers, offered_rate, {aggregate_metric("avg", "cpu_all")} AS avg_cpu,
       avg((value > 0.5)::INT) FILTER (metric = 'cpu_all') AS busy_share, {aggregate_metric("max", "heap_all")} AS peak_heap,
       {aggregate_metric("max", "executors_needed")} AS peak_executors_needed, {aggregate_metric("sum", "storage_write_bytes")} AS written_bytes
FROM steps JOIN deployments AS d USING (stream_name)
LEFT JOIN job_samples AS s ON s.job_name = d.job_name AND ts >= start_ts AND ts < end_ts
GROUP BY 1, 2, 3, 4, 5
"""

STEP_RECOVERY = f"""
WITH {STREAM_SAMPLES_CTE}, {_STEPS_CTE},
pauses AS (
    SELECT steps.stream_name, rate, end_ts, ts, value,
           max(ts) FILTER (value > 20000) OVER (PARTITION BY steps.stream_name, rate) AS last_breach
    FROM steps LEFT JOIN stream_samples AS s
      ON s.stream_name = steps.stream_name AND metric = 'read_lag_ms'
     AND ts >= end_ts AND ts < end_ts + INTERVAL 600 SECOND
)
SELECT stream_name, rate, end_ts, max(value) AS peak_lag_ms,
       min(ts) FILTER (last_breach IS NULL OR ts > last_breach) AS recovered_ts,
       epoch(recovered_ts - end_ts) AS recovery_s
FROM pauses GROUP BY 1, 2, 3
"""

LAG_GROWTH = f"""
WITH {STREAM_SAMPLES_CTE}, {_STEPS_CTE},
fits AS (
    SELECT steps.stream_name, rate, count(value) AS samples,
           if(count(DISTINCT ts) > 1, regr_slope(value, epoch_us(ts - start_ts)) * 1e6, NULL) AS growth_ms_per_s,
           regr_intercept(value, epoch_us(ts - start_ts))
               + growth_ms_per_s * max(epoch(end_ts - start_ts)) AS end_lag_ms
    FROM steps LEFT JOIN stream_samples AS s
      ON s.stream_name = steps.stream_name AND metric = 'read_lag_ms' AND ts >= start_ts AND ts < end_ts
    GROUP BY 1, 2
)
SELECT *, if(growth_ms_per_s > 1, greatest((86400000 - end_lag_ms) / growth_ms_per_s / 3600, 0), NULL) AS hours_to_loss
FROM fits
"""

BATCH_OVERRUNS = f"""
WITH {_BATCHES_CTE},
overruns AS (
    SELECT job_name, run_id, batch_id - row_number() OVER (PARTITION BY job_name, run_id ORDER BY batch_id) AS streak
    FROM batches WHERE total_ms > 10000
),
streaks AS (SELECT job_name, run_id, count(*) AS size FROM overruns GROUP BY job_name, run_id, streak),
longest AS (SELECT job_name, run_id, max(size) AS size FROM streaks GROUP BY 1, 2)
SELECT job_name, run_id, count(*) AS batches, sum(input_rows)::BIGINT AS input_rows,
       count(*) FILTER (total_ms > 10000) AS overruns, coalesce(max(size), 0) AS longest_streak,
       max(total_ms) AS max_ms,
       1000 * sum(input_rows) FILTER (total_ms IS NOT NULL) / nullif(sum(total_ms), 0) AS rows_per_s
FROM batches LEFT JOIN longest USING (job_name, run_id) GROUP BY 1, 2
"""

OFFSET_DISCONTINUITIES = f"""
WITH {_BATCHES_CTE},
chained AS (
    SELECT *, lag(run_id) OVER in_order AS previous_run,
           max(end_offset) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expected_offset
    FROM batches WINDOW in_order AS (PARTITION BY job_name ORDER BY started_ts, run_id, batch_id)
)
SELECT job_name, run_id, batch_id, started_ts, start_offset, expected_offset,
       if(start_offset > expected_offset, 'gap', 'replay') AS kind, abs(start_offset - expected_offset) AS distance,
       previous_run <> run_id AS after_restart
FROM chained WHERE start_offset <> expected_offset
"""

BATCH_COST_MODEL = f"""
WITH {_BATCHES_CTE},
fits AS (
    SELECT job_name, count(*) AS batches,
           if(count(DISTINCT input_rows) > 1, regr_intercept(total_ms, input_rows), NULL) AS overhead_ms,
           if(count(DISTINCT input_rows) > 1, regr_slope(total_ms, input_rows), NULL) AS ms_per_row,
           if(count(DISTINCT input_rows) > 1 AND count(DISTINCT total_ms) > 1,
              regr_r2(total_ms, input_rows), NULL) AS r2
    FROM batches WHERE total_ms IS NOT NULL GROUP BY 1
)
SELECT *, if(ms_per_row > 0 AND overhead_ms < 10000, (10000 - overhead_ms) / ms_per_row / 10, NULL) AS capacity_per_s
FROM fits
"""

STEP_BATCHES = f"""
WITH {_STEPS_CTE}, {_BATCHES_CTE}
SELECT stream_name, rate, d.job_name, offered_rate, count(batch_id) AS batches,
       count(*) FILTER (total_ms > 10000) AS overruns, avg(input_rows) AS avg_input_rows,
       avg(timing.fetch_ms) AS avg_fetch_ms, avg(timing.write_ms) AS avg_write_ms, avg(total_ms) AS avg_total_ms
FROM steps JOIN deployments AS d USING (stream_name)
LEFT JOIN batches AS b ON b.job_name = d.job_name AND started_ts >= start_ts AND started_ts < end_ts
GROUP BY 1, 2, 3, 4
"""

RAMP_AUDIT = f"""
WITH {STREAM_SAMPLES_CTE}, {_STEPS_CTE},
planned AS (
    SELECT stream_name, hosts AS planned_producers,
           unnest(generate_series(ceil((workers - 5) * 1000 / hosts)::BIGINT,
                                  ceil((workers + 6) * 1000 / hosts)::BIGINT,
                                  ceil(1000 / hosts)::BIGINT))::INT AS rate
    FROM (SELECT *, greatest((workers + 9) // 10, 1)::BIGINT AS hosts FROM deployments)
),
logged AS (
    SELECT steps.*, sum(value) AS arrived
    FROM steps LEFT JOIN stream_samples AS s
      ON s.stream_name = steps.stream_name AND metric = 'incoming_records' AND ts >= start_ts AND ts < end_ts
    GROUP BY ALL
)
SELECT stream_name, rate,
       CASE WHEN producers IS NULL THEN 'not_run' WHEN planned_producers IS NULL THEN 'unplanned'
            WHEN failed THEN 'failed' WHEN producers < planned_producers THEN 'short_of_producers'
            ELSE 'as_planned' END AS outcome,
       planned_producers, producers, offered_rate,
       if(rate > 0, 100 * arrived / offered_rate / epoch(end_ts - start_ts), NULL) AS arrived_pct
FROM logged FULL JOIN planned USING (stream_name, rate)
"""

SHARD_REQUIREMENTS = f"""
WITH {STREAM_SAMPLES_CTE},
limits(metric, per_s) AS (VALUES ('put_total', 1000), ('put_bytes', 1048576), ('read_bytes', 2097152)),
peaks AS (
    SELECT stream_name, sum(value) / per_s / 60 AS peak_shards, period_start AS peak_start, metric AS limited_by,
           greatest(ceil(peak_shards * 1.25), 1)::BIGINT AS needed_shards
    FROM stream_samples JOIN limits USING (metric) GROUP BY stream_name, period_start, metric, per_s
    QUALIFY row_number() OVER (PARTITION BY stream_name ORDER BY peak_shards DESC, period_start, metric) = 1
)
SELECT stream_name, shards, peak_shards, peak_start, limited_by, needed_shards, shards - needed_shards AS spare_shards
FROM deployments LEFT JOIN peaks USING (stream_name)
"""
