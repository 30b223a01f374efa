"""Test reports against hand-calculated results for small inputs."""

from millrace.analysis import batches, devices, health, landing, metrics, trials
from tests.builders import (
    START_MS,
    timestamp_at,
    batch_report,
    deployment,
    make_dataframe,
    job_sample,
    load_run,
    sample,
    stream_sample,
)
from tests.compare import assert_rows


def build_metric_series(metric, *values):
    """Build one sample per minute, leaving a gap wherever the value is None."""
    return [
        stream_sample("s", metric, 60 * n, value)
        for n, value in enumerate(values)
        if value is not None
    ]


def test_rollup_groups_by_exact_dimensions_regardless_of_order(spark):
    dimension_maps = [
        {"b": "2", "a": None, "a-": "1"},
        {"a-": "1", "a": None, "b": "2"},
        {},
    ]
    rows = [
        sample("n", dimensions, "m", second, value)
        for dimensions, second, value in zip(dimension_maps, (0, 299, 300), (1, 4, 9))
    ]
    assert_rows(
        metrics.rollup(make_dataframe(spark, "metric_samples", rows), period_s=300),
        [
            ("n", "m", "a,a-=1,b=2", timestamp_at(0), 2, 5.0, 2.5, 4.0),
            ("n", "m", "", timestamp_at(300), 1, 9.0, 9.0, 9.0),
        ],
    )


def test_shard_limits_are_exact_beyond_32_bits(spark):
    samples_df = make_dataframe(
        spark,
        "metric_samples",
        build_metric_series("read_bytes", 4_529_848_320, 4_529_848_321),
    )
    capacity_df = metrics.capacity(
        samples_df,
        make_dataframe(spark, "deployments", [deployment("s", "j", shards=36)]),
    )
    for result_df in (
        capacity_df,
        metrics.compare_to_shard_limit(samples_df, "read_bytes", shards=36),
    ):
        assert_rows(
            result_df.select("period_limit", "over_limit"),
            [(4_529_848_320, False), (4_529_848_320, True)],
        )


def test_backlog_does_not_carry_excess_reads_forward(spark):
    rows = build_metric_series(
        "incoming_records", 10, None, None, 7
    ) + build_metric_series("read_records", 4, 100, None, 2)
    backlog_df = health.consumer_backlog(make_dataframe(spark, "metric_samples", rows))
    assert_rows(
        backlog_df.select("period_start", "backlog"),
        [(timestamp_at(0), 6.0), (timestamp_at(60), 0.0), (timestamp_at(180), 5.0)],
    )


def test_backlog_keeps_precision_after_extreme_read_counts(spark):
    rows = build_metric_series(
        "incoming_records", None, 5, 7, None, 1
    ) + build_metric_series("read_records", 1e300, None, None, 1e18)
    backlog_df = health.consumer_backlog(
        make_dataframe(spark, "metric_samples", rows)
    ).orderBy("period_start")
    assert [row.backlog for row in backlog_df.collect()] == [0, 5, 12, 0, 1]


def test_lag_breach_episode_ends_on_recovery_or_missing_samples(spark):
    rows = build_metric_series(
        "read_lag_ms", 20_000, 30_000, 30_000, 5, 25_000, None, 21_000
    )
    assert_rows(
        health.lag_breach_episodes(make_dataframe(spark, "metric_samples", rows)).drop(
            "stream_name"
        ),
        [
            (timestamp_at(60), timestamp_at(180), 2, 30_000.0, timestamp_at(60), True),
            (
                timestamp_at(240),
                timestamp_at(300),
                1,
                25_000.0,
                timestamp_at(240),
                False,
            ),
            (
                timestamp_at(360),
                timestamp_at(420),
                1,
                21_000.0,
                timestamp_at(360),
                False,
            ),
        ],
    )


def test_null_valued_sample_counts_as_job_heartbeat(spark):
    rows = [
        job_sample("j", "anything", second, None, run_id="r")
        for second in (59, 60, 300)
    ]
    assert_rows(
        health.metric_gaps(make_dataframe(spark, "metric_samples", rows)),
        [("j", timestamp_at(120), timestamp_at(300), 3)],
    )


def test_latency_baseline_is_robust_to_outliers(spark):
    rows = build_metric_series(
        "put_latency_ms", 9, 10, 10, 11, 12, 500
    ) + build_metric_series("read_latency_ms", 5, 5, 5, 500)
    anomalies_df = health.latency_anomalies(
        make_dataframe(spark, "metric_samples", rows)
    )
    assert_rows(
        anomalies_df,
        [("s", "put_latency_ms", timestamp_at(300), 500.0, 10.5, 1.0, 489.5)],
    )


def test_lag_grows_during_load_step_and_recovers_after_last_breach(spark):
    runs_df = make_dataframe(spark, "load_runs", [load_run("s", 1000, 0, 180)])
    lag_df = make_dataframe(
        spark,
        "metric_samples",
        build_metric_series(
            "read_lag_ms", 0, 30_000, 60_000, 50_000, 10, 25_000, 10, 10
        ),
    )
    assert_rows(
        trials.lag_growth(runs_df, lag_df), [("s", 1000, 3, 500.0, 90_000.0, 47.95)]
    )
    assert_rows(
        trials.step_recovery_time(runs_df, lag_df),
        [("s", 1000, timestamp_at(180), 50_000.0, timestamp_at(360), 180.0)],
    )


def test_offset_continuity_is_checked_against_max_previous_offset(spark):
    offset_ranges = [
        ("a", 0, 0, 100),
        ("a", 0, 0, 100),
        ("b", 1, 40, 60),
        ("b", 2, 100, 120),
        ("b", 3, 150, 160),
    ]
    reports = [
        batch_report("j", run_id, batch_id, batch_id * 1000, start, end)
        for run_id, batch_id, start, end in offset_ranges
    ]
    discontinuities_df = batches.offset_breaks(
        make_dataframe(spark, "batch_progress", reports)
    )
    result_df = discontinuities_df.select(
        "batch_id", "kind", "distance", "after_restart"
    )
    assert_rows(result_df, [(1, "replay", 60, True), (3, "gap", 30, False)])


def test_missing_batch_or_null_duration_ends_overrun_streak(spark):
    durations_ms = {0: 11_000, 1: 11_000, 3: 11_000, 4: None, 5: 17_000, 6: 10_000}
    reports = [
        batch_report("j", "r", batch_id, batch_id, 0, 600, total_ms)
        for batch_id, total_ms in durations_ms.items()
    ]
    overruns_df = batches.batch_overruns(
        make_dataframe(spark, "batch_progress", reports)
    )
    assert_rows(overruns_df, [("j", "r", 6, 3600, 4, 2, 17_000, 50.0)])


def test_sequence_audit_detects_missing_and_duplicate_ids(spark):
    sequence_ids = ["001", "1", "2", "5", "70000", "x", " 3"]
    events_df = make_dataframe(
        spark,
        "device_events",
        [{"udid": "d", "sequenceid": sequence_id} for sequence_id in sequence_ids],
    )
    assert_rows(
        devices.sequence_audit(events_df), [("d", 5, 1, 70_000, 1, 69_996, 2, 69_994)]
    )


def test_identity_groups_link_devices_using_separate_user_and_household_namespaces(
    spark,
):
    links = [
        ("c", 1, None),
        ("b", 1, 2),
        ("a", None, 2),
        ("x", None, 1),
        ("y", None, None),
        (None, 1, 1),
    ]
    events_df = make_dataframe(
        spark,
        "device_events",
        [
            {"udid": udid, "userid": user_id, "hhid": household_id}
            for udid, user_id, household_id in links
        ],
    )
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("x", "x", 1),
        ("y", "y", 1),
    ]
    assert_rows(devices.identity_groups(events_df), expected)


def test_reconcile_detects_missing_duplicate_and_modified_rows(spark):
    schema = "eventtype string, `event.a` string, `event.b` string"
    source_rows = [("lost", "1", None)] * 2 + [
        ("doubled", "2", None),
        ("altered", "", None),
        (None, "shifted", None),
    ]
    target_rows = (
        [("lost", "1", None)]
        + [("doubled", "2", None)] * 2
        + [("altered", None, None), (None, None, "shifted")]
    )
    assert_rows(
        landing.reconcile(
            spark.createDataFrame(source_rows, schema),
            spark.createDataFrame(target_rows, schema),
        ),
        [
            ("lost", 2, 1, 1, 0),
            ("doubled", 1, 2, 0, 1),
            ("altered", 1, 1, 1, 1),
            (None, 1, 1, 1, 1),
        ],
    )


def test_latency_anomaly_requires_score_strictly_above_ten(spark):
    rows = build_metric_series("put_latency_ms", 9, 9, 10, 10, 11, 20, 20.5)
    assert_rows(
        health.latency_anomalies(make_dataframe(spark, "metric_samples", rows)).select(
            "value", "score"
        ),
        [(20.5, 10.5)],
    )


def test_lag_growth_of_one_ms_per_second_has_no_forecast(spark):
    runs_df = make_dataframe(spark, "load_runs", [load_run("s", 1000, 0, 120)])
    lag_df = make_dataframe(
        spark, "metric_samples", build_metric_series("read_lag_ms", 0, 60)
    )
    assert_rows(trials.lag_growth(runs_df, lag_df), [("s", 1000, 2, 1.0, 120.0, None)])


def test_batch_duration_equal_to_trigger_interval_is_not_an_overrun(spark):
    runs_df = make_dataframe(spark, "load_runs", [load_run("s", 1000, 0, 20)])
    reports = [
        batch_report("j", "r", batch_id, batch_id * 10, 0, 5, total_ms)
        for batch_id, total_ms in enumerate([10_000, 10_001, 99_000])
    ]
    deployments_df = make_dataframe(spark, "deployments", [deployment("s", "j")])
    profile_df = trials.step_batch_profile(
        runs_df, deployments_df, make_dataframe(spark, "batch_progress", reports)
    )
    assert_rows(
        profile_df.select("batches", "overruns", "avg_total_ms"), [(2, 1, 10_000.5)]
    )


def test_event_is_late_only_when_delay_exceeds_trigger_interval(spark):
    rows = [
        {"timestamp": START_MS - delay_ms, "ingestiontimestamp": START_MS}
        for delay_ms in (-1, 0, 10_000, 10_001)
    ]
    assert_rows(
        devices.ingest_delays(make_dataframe(spark, "device_events", rows)),
        [(timestamp_at(0), None, 4, 1, 1, 0, 10_001, 10_001)],
    )


def test_event_type_totals_count_empty_strings_but_not_null_structs(spark):
    rows = [
        {
            "udid": "a",
            "timestamp": 5,
            "event": {"action": "", "mediaId": 2},
            "appdata": {"name": "app"},
        },
        {"udid": "a", "timestamp": 9, "event": {"mediaId": 7}},
        {},
    ]
    assert_rows(
        devices.event_type_totals(make_dataframe(spark, "device_events", rows)),
        [(None, 3, 1, 1, 1, 0, 7, 9)],
    )


def test_landed_files_are_counted_as_new_empty_or_replayed(spark):
    contents = [
        (0, "a\n1\n"),
        (1, "a\n1\n"),
        (2, "a\n"),
        (3, "a\n"),
        (3599, "b\né\n"),
        (3600, "a\n1\n"),
    ]
    files = [
        {"file_path": str(second), "written_ts": timestamp_at(second), "content": text}
        for second, text in contents
    ]
    report_df = landing.file_report(make_dataframe(spark, "landed_files", files))
    assert_rows(
        report_df,
        [(timestamp_at(0), 5, 17, 2, 2, 1), (timestamp_at(3600), 1, 4, 1, 0, 1)],
    )
