"""CLI tests. All payloads, including malformed ones, are synthetic."""

import pytest

from millrace import cli
from millrace.sources.tables import read_table
from tests.builders import (
    START,
    START_MS,
    FakeStreamSource,
    data_files,
    make_records,
    stream_sample,
)
from tests.compare import collect_rows

INPUT = {
    "stream_records": make_records(
        [{"eventId": "a", "eventType": "error", "timestamp": START_MS, "tags": [1]}] * 2
    ),
    "device_events": [{"eventid": "a", "udid": "d", "timestamp": START_MS}],
    "metric_samples": [
        stream_sample("s", "read_lag_ms", second, 1e6) for second in (0, 60)
    ],
}


@pytest.mark.parametrize(
    ("command", "layout", "written"),
    [
        (
            "flatten --partition-keys year month --max-records-per-shard 9",
            "stream_records",
            "events/year=2024/month=2",
        ),
        (
            "route --event-types error,metric --report-progress",
            "stream_records",
            "metrics",
        ),
        (
            "copy --any-key-case --source-option maxFileAge 30d",
            "stream_records",
            "events",
        ),
        ("copy --infer-schema", "stream_records", "events"),
        ("fan-out --routes error", "stream_records", "events/route=error"),
        (
            "fan-out --routes error --partition-keys day",
            "stream_records",
            "events/route=error/day=29",
        ),
        (
            "flatten --partition-keys appdata.name --show-batches --report-progress",
            "device_events",
            "events",
        ),
        ("relationalize --max-records-per-shard 1", "stream_records", "tables"),
        ("raw-copy", "stream_records", "records"),
        ("dedup --max-bytes-per-batch 1", "device_events", "events"),
        ("summarize device-state", "device_events", "data"),
        ("lag-alarms --lag-limit-ms 5", "metric_samples", "alarms"),
    ],
)
def test_streaming_command_skips_backlog_and_writes_new_records(
    spark, tmp_path, command, layout, written
):
    source = FakeStreamSource(spark, tmp_path, layout)
    source_args = (
        f"--table new_{source.table} --location {source.location} --layout {layout}"
    )
    job_args = (
        f"--name job --output {source.output} --checkpoint {tmp_path}/checkpoint --once"
    )
    for is_backlog in (True, False):
        source.send(INPUT[layout])
        cli.main(f"{command} {source_args} {job_args}".split(), spark)
        assert bool(data_files(source.output / written)) != is_backlog


def test_job_output_can_be_streamed_by_downstream_job(spark, tmp_path):
    source = FakeStreamSource(spark, tmp_path, "stream_records")
    copied_table_args = f"--table copied_{source.table} --location {tmp_path}/copy/events --layout copied_json"
    for seq_no, event_id in enumerate("aab"):
        source.send(make_records([{"eventId": event_id}], first=seq_no))
        for command, source_args in (
            ("copy", f"--table {source.table}"),
            ("dedup", copied_table_args),
        ):
            path_args = f"--output {tmp_path}/{command} --checkpoint {tmp_path}/{command}-checkpoint"
            cli.main(
                f"{command} {source_args} --name {command} {path_args} --start earliest --once".split(),
                spark,
            )
    assert sorted(
        collect_rows(spark.read.parquet(f"{tmp_path}/dedup/events").select("eventid"))
    ) == [("a",), ("b",)]


def test_imports_producer_logs_as_load_runs_table(spark, tmp_path):
    timestamp = "Thu Feb 29 12:00:00 UTC 2024"
    (tmp_path / "log").write_text(
        f"Status: SUCCESS\nArgs: s here 60 5\nStart Time: {timestamp}\nEnd Time: {timestamp}\n"
    )
    cli.main(
        f"import-runs {tmp_path} --output {tmp_path}/load_runs.parquet".split(), spark
    )
    runs = read_table(spark, str(tmp_path), "load_runs")
    assert collect_rows(runs.drop("producer")) == [
        ("s", "here", 60, 5, "SUCCESS", START, START)
    ]


def test_validate_prints_count_per_verdict(spark, tmp_path, capsys):
    source = FakeStreamSource(spark, tmp_path, "stream_records")
    source.send(make_records(["[]"]))
    cli.main(f"validate --table {source.table} --output {source.output}".split(), spark)
    assert "not_object" in capsys.readouterr().out
