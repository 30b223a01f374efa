"""Compare every query that has a SQL equivalent against DuckDB's result on the same tables."""

import pytest

from millrace.plans import (
    health,
    health_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    payloads,
    payloads_sql,
    traffic,
    traffic_sql,
    trials,
    trials_sql,
    widgets,
    widgets_sql,
)
from tests.compare import assert_matches_sql

QUERIES = [
    (ingest.flatten_stream_to_csv, ingest_sql.VALID_EVENTS),
    (ingest.route_stream_to_csv, ingest_sql.LOAD_TEST_EVENTS),
    (ingest.copy_stream_to_json, ingest_sql.VALID_EVENTS),
    (ingest.copy_stream_inferred_schema, ingest_sql.COPIED_OBJECTS),
    (ingest.relationalize_stream_inferred, ingest_sql.RELATIONAL_TABLE_SIZES),
    (ingest.hourly_partitioned_sink, ingest_sql.EVENTS_PER_HOUR),
    (ingest.fan_out_by_event_type, ingest_sql.EVENTS_PER_ROUTE),
    (ingest.route_event_types, ingest_sql.WATCHED_EVENTS),
    (ingest.flatten_archive_backfill, ingest_sql.STORED_EVENTS),
    (ingest.compact_landed_csv, ingest_sql.LANDED_EVENTS),
    (ingest.reconcile_flatten_output, ingest_sql.RECONCILED_EVENTS),
    (ingest.landed_file_report, ingest_sql.FILES_PER_HOUR),
    (payloads.validate_payloads, payloads_sql.VALIDATION_RESULTS),
    (payloads.normalize_key_case, payloads_sql.CASE_NORMALIZED_EVENTS),
    (payloads.preview_events, payloads_sql.FIRST_EVENTS),
    (payloads.infer_json_schema, payloads_sql.PATH_PROFILE),
    (payloads.schema_drift_report, payloads_sql.SCHEMA_DRIFT),
    (payloads.rescue_undeclared_fields, payloads_sql.UNDECLARED_LEAVES),
    (payloads.relationalize_root_table, payloads_sql.SESSION_ROOTS),
    (payloads.relationalize_child_table, payloads_sql.TRACKS),
    (payloads.relationalize_nested_arrays, payloads_sql.TRACK_BITRATES),
    (widgets.job_data_movement, widgets_sql.JOB_DATA_MOVEMENT),
    (widgets.job_memory, widgets_sql.JOB_MEMORY),
    (widgets.job_cpu, widgets_sql.JOB_CPU),
    (widgets.job_executors, widgets_sql.JOB_EXECUTORS),
    (widgets.read_bytes, widgets_sql.READ_BYTES),
    (widgets.read_lag, widgets_sql.READ_LAG),
    (widgets.read_latency, widgets_sql.READ_LATENCY),
    (widgets.read_records, widgets_sql.READ_RECORDS),
    (widgets.read_success, widgets_sql.READ_SUCCESS),
    (widgets.read_exceeded, widgets_sql.READ_EXCEEDED),
    (widgets.incoming_bytes, widgets_sql.INCOMING_BYTES),
    (widgets.incoming_records, widgets_sql.INCOMING_RECORDS),
    (widgets.put_bytes, widgets_sql.PUT_BYTES),
    (widgets.put_latency, widgets_sql.PUT_LATENCY),
    (widgets.write_exceeded, widgets_sql.WRITE_EXCEEDED),
    (widgets.put_success_pct, widgets_sql.PUT_SUCCESS_PCT),
    (widgets.put_failed_pct, widgets_sql.PUT_FAILED_PCT),
    (widgets.put_throttled_pct, widgets_sql.PUT_THROTTLED_PCT),
    (health.health_dashboard, health_sql.DASHBOARD_LINES),
    (health.metric_select, health_sql.KEY_SERIES_SAMPLES),
    (health.metric_rollup, health_sql.SERIES_ROLLUP),
    (health.metric_ratio, health_sql.READ_RATIO),
    (health.metric_capacity, health_sql.CAPACITY),
    (health.metric_threshold, health_sql.RESOURCE_BREACHES),
    (health.job_stream_health, health_sql.JOB_STREAM_HEALTH),
    (health.consumer_backlog, health_sql.CONSUMER_BACKLOG),
    (health.lag_breach_episodes, health_sql.LAG_BREACH_EPISODES),
    (health.metric_gaps, health_sql.METRIC_GAPS),
    (health.latency_anomalies, health_sql.LATENCY_ANOMALIES),
    (live.stream_metric_rollup, health_sql.SERIES_ROLLUP),
    (trials.run_report, trials_sql.RUN_REPORT),
    (trials.sustained_rate, trials_sql.SUSTAINED_RATE),
    (trials.step_resource_profile, trials_sql.STEP_RESOURCES),
    (trials.step_recovery_time, trials_sql.STEP_RECOVERY),
    (trials.worker_scaling_summary, trials_sql.WORKER_SCALING),
    (trials.fit_lag_growth, trials_sql.LAG_GROWTH),
    (trials.step_batch_profile, trials_sql.STEP_BATCHES),
    (trials.ramp_plan_audit, trials_sql.RAMP_AUDIT),
    (trials.shard_sizing_report, trials_sql.SHARD_REQUIREMENTS),
    (trials.batch_overrun_report, trials_sql.BATCH_OVERRUNS),
    (trials.offset_continuity_audit, trials_sql.OFFSET_DISCONTINUITIES),
    (trials.fit_batch_cost_model, trials_sql.BATCH_COST_MODEL),
    (traffic.shard_load_report, traffic_sql.SHARD_LOAD),
    (traffic.field_fill_profile, traffic_sql.FILL_PROFILE),
    (traffic.ingest_delay_report, traffic_sql.INGEST_DELAYS),
    (traffic.device_sequence_audit, traffic_sql.SEQUENCE_AUDIT),
    (traffic.device_identity_groups, traffic_sql.IDENTITY_GROUPS),
    (live.stream_throttle_windows, live_sql.THROTTLED_WINDOWS),
    (live.stream_lag_alarms, live_sql.LAG_ALARMS),
    (live.stream_event_counts, live_sql.EVENT_COUNTS),
    (live.stream_device_state_upsert, live_sql.DEVICE_STATES),
    (live.stream_device_sessions, live_sql.DEVICE_SESSIONS),
]


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)
