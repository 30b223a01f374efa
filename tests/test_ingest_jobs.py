"""Streaming ingestion job tests. All events and malformed payloads are synthetic."""

import json

import pytest
from pyspark.sql import functions as F
from millrace.operators.flatten import flat_schema
from millrace.plans.ingest import live_progress_metrics, self_reported_reads
from millrace.schema import BIGINT, EVENT_SCHEMA, TABLE_SCHEMAS, struct
from millrace.sinks.files import FileSink
from millrace.sinks.formats import CSV
from millrace.sources import catalog
from millrace.streaming.ingest import (
    IngestOptions,
    start_copy,
    start_fan_out,
    start_flatten,
    start_route,
)
from millrace.streaming.job import read_quarantine
from tests.builders import START, START_MS, FakeStreamSource, data_files, make_records
from tests.compare import assert_rows, collect_rows, sql_rows
from tests.crashes import crash_before_move, delete_last_commit, delete_last_log_entry

FLAT_EVENT_SCHEMA = flat_schema(TABLE_SCHEMAS["device_events"])


@pytest.fixture
def stream(spark, tmp_path):
    return FakeStreamSource(spark, tmp_path, "stream_records")


@pytest.fixture
def events(spark, tmp_path):
    return FakeStreamSource(spark, tmp_path, "device_events")


def read_output_event_ids(spark, source):
    return sorted(
        row.eventid
        for row in FileSink(spark, source.output / "events", CSV)
        .read(FLAT_EVENT_SCHEMA)
        .collect()
    )


def read_json_lines(directory):
    return [
        json.loads(line)
        for file in data_files(directory)
        for line in file.read_text().splitlines()
    ]


def test_flatten_writes_single_directory_with_consistent_header(spark, stream):
    stream.send(
        make_records(
            [{"eventId": "a", "event": {"errorCode": "E1"}}, "{", {"userId": "7"}]
        )
    )
    stream.send(make_records([{"eventId": "b"}, {"eventId": "b"}], first=3))
    start_flatten(spark, stream.settings()).awaitTermination()

    files = data_files(stream.output / "events")
    assert {file.parent for file in files} == {stream.output / "events"}
    assert {file.read_text().split("\n")[0] for file in files} == {
        ",".join(FLAT_EVENT_SCHEMA.names)
    }
    assert read_output_event_ids(spark, stream) == ["a", "b", "b"]
    quarantine = read_quarantine(spark, stream.output).select(
        "seq_no", "payload", "verdict", "bad_fields"
    )
    assert_rows(
        quarantine,
        [(1, "{", "malformed", None), (2, '{"userId": "7"}', "wrong_type", "userId")],
    )


@pytest.mark.parametrize(
    ("matching", "after"),
    [
        ("cuts/1", 0),
        ("events/_receipts", 1),
        ("events/part-", 2),
        ("quarantine/part-", 0),
    ],
)
def test_flatten_resumes_after_crash_without_data_loss_or_duplicates(
    spark, stream, matching, after
):
    ids = [f"{index:02}" for index in range(20)]
    stream.send(make_records([{"eventId": ids[0]}]))
    stream.send(
        make_records(["[", *({"eventId": event_id} for event_id in ids[1:15])], first=1)
    )
    with crash_before_move(matching, after):
        start_flatten(spark, stream.settings()).awaitTermination()
    stream.send(
        make_records([{"eventId": event_id} for event_id in ids[15:]], first=16)
    )
    start_flatten(spark, stream.settings()).awaitTermination()
    assert read_output_event_ids(spark, stream) == ids
    assert read_quarantine(spark, stream.output).count() == 1


def test_job_started_on_empty_stream_processes_all_new_records(spark, stream):
    query = start_flatten(
        spark, stream.settings(start="latest", once=False, interval="50 milliseconds")
    )
    try:
        for seq_no in range(2):
            stream.send(make_records([{"eventId": str(seq_no)}], first=seq_no))
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_output_event_ids(spark, stream) == ["0", "1"]


def test_job_with_new_checkpoint_is_not_treated_as_replay(spark, stream, tmp_path):
    stream.send(make_records([{"eventId": "a"}]))
    for checkpoint in ("first", "second"):
        start_flatten(
            spark, stream.settings(checkpoint=str(tmp_path / checkpoint))
        ).awaitTermination()
    assert read_output_event_ids(spark, stream) == ["a", "a"]


def test_declared_schema_is_read_from_catalog(spark, stream):
    catalog.register_records(
        spark, "own_schema", stream.location, struct(Reading=struct(Volts=BIGINT))
    )
    stream.send(
        make_records([{"Reading": {"Volts": 230}, "eventId": "undeclared here"}])
    )
    start_flatten(spark, stream.settings(table="own_schema")).awaitTermination()
    assert [file.read_text() for file in data_files(stream.output / "events")] == [
        "reading.Volts\n230\n"
    ]


def test_any_key_case_matches_case_insensitively_and_quarantines_original_payload(
    spark, stream
):
    stream.send(make_records(['{"EVENTID":"a"}', '{"UserID":"seven"}']))
    start_flatten(
        spark, stream.settings(), IngestOptions(any_key_case=True)
    ).awaitTermination()
    assert read_output_event_ids(spark, stream) == ["a"]
    quarantine = read_quarantine(spark, stream.output)
    assert_rows(
        quarantine.select("payload", "bad_fields"), [('{"UserID":"seven"}', "userId")]
    )


def test_route_writes_listed_types_once_per_entry_and_no_empty_files(spark, stream):
    stream.send(make_records([{"eventId": "dropped", "eventType": "other"}]))
    start_route(
        spark, stream.settings(), "error,metric,error,unseen"
    ).awaitTermination()
    assert data_files(stream.output) == []
    stream.send(
        make_records(
            [
                {"eventId": name, "eventType": name}
                for name in ("error", "metric", "Error")
            ],
            first=1,
        )
    )
    start_route(
        spark, stream.settings(), "error,metric,error,unseen"
    ).awaitTermination()
    assert read_output_event_ids(spark, stream) == ["error", "error", "metric"]


def test_route_prints_batches_when_show_batches_is_enabled(spark, stream, capsys):
    stream.send(make_records([{"eventId": "shown-id", "surprise": [1]}]))
    start_route(
        spark, stream.settings(), "error", IngestOptions(show_batches=True)
    ).awaitTermination()
    stderr = capsys.readouterr().err
    assert (
        "wifiSsid: string" in stderr
        and "shown-id" in stderr
        and "surprise: array" in stderr
    )


def test_copy_preserves_nesting_and_drops_undeclared_keys(spark, stream):
    stream.send(
        make_records(
            [
                {"eventId": "a", "event": {"bitrate": 5, "tracks": []}, "tags": ["x"]},
                "{}",
            ]
        )
    )
    stream.send([])
    start_copy(spark, stream.settings()).awaitTermination()
    assert sorted(read_json_lines(stream.output / "events"), key=len) == [
        {},
        {"event": {"bitrate": 5}, "eventid": "a"},
    ]
    assert all(file.stat().st_size for file in data_files(stream.output))


def test_partition_keys_are_derived_from_columns_and_event_time(spark, events):
    events.send(
        [
            {"timestamp": START_MS + 12 * 3_600_000 - 1, "eventtype": "a/b"},
            {"timestamp": -1, "eventtype": "c"},
        ]
    )
    start_copy(
        spark, events.settings(), options=IngestOptions(["eventtype", "day", "hour"])
    ).awaitTermination()
    assert [
        str(file.parent.relative_to(events.output))
        for file in data_files(events.output)
    ] == [
        "events/eventtype=a%2Fb/day=29/hour=23",
        "events/eventtype=c/day=__HIVE_DEFAULT_PARTITION__/hour=__HIVE_DEFAULT_PARTITION__",
    ]


@pytest.mark.parametrize(
    "matching", ["events/_receipts", "nested/_receipts", "nested/part-"]
)
def test_fan_out_outputs_are_consistent_after_crash_recovery(spark, events, matching):
    events.send(
        [
            {"eventid": str(n), "eventtype": name}
            for n, name in enumerate(["error", "error", "odd", None])
        ]
    )
    with crash_before_move(matching):
        start_fan_out(spark, events.settings(), ["error", "unseen"]).awaitTermination()
    start_fan_out(spark, events.settings(), ["error", "unseen"]).awaitTermination()
    assert {file.parent.name for file in data_files(events.output / "events")} == {
        "route=error",
        "route=other",
    }
    assert read_output_event_ids(spark, events) == sorted(
        line["eventid"] for line in read_json_lines(events.output / "nested")
    )
    assert read_output_event_ids(spark, events) == ["0", "1", "2", "3"]


def test_reported_read_metrics_match_stream_totals(spark, tables):
    totals = self_reported_reads(spark, tables).agg(
        F.sum("read_records"), F.sum("read_bytes")
    )
    assert_rows(
        totals,
        sql_rows("SELECT count(*), sum(strlen(payload)) FROM stream_records", tables),
    )


@pytest.mark.parametrize(("start", "expected"), [("earliest", "abc"), ("latest", "bc")])
def test_commit_log_skips_staging_and_prevents_duplicates_after_crash(
    spark, events, start, expected
):
    def run_copy():
        options = IngestOptions(["hour"], commit_log=True)
        start_copy(
            spark, events.settings(start=start), options=options
        ).awaitTermination()

    for index, event_id in enumerate("abc"):
        events.send([{"eventid": event_id, "timestamp": START_MS + index * 3_600_000}])
        run_copy()
        if index:
            delete_last_commit(events.settings())
            if event_id == "c":
                # Simulate a crash after the batch's files are written but before they are recorded in the commit log.
                delete_last_log_entry(events.output / "events" / "_spark_metadata")
            run_copy()
    output_df = spark.read.json(str(events.output / "events")).select("eventid", "hour")
    assert_rows(
        output_df, [(event_id, 12 + "abc".index(event_id)) for event_id in expected]
    )
    assert not (events.output / "events" / "_staging").exists()


def test_progress_metrics_match_table_row_counts(spark, tables):
    ((name, input_rows, output_rows, batches, busy_ms),) = collect_rows(
        live_progress_metrics(spark, tables)
    )
    counts = sql_rows(
        "SELECT count(*), count(*) FILTER (eventtype = 'testevent') FROM device_events",
        tables,
    )
    assert (name, [(input_rows, output_rows)]) == ("route", counts)
    assert batches >= 1 and busy_ms >= 0


def test_json_table_registers_idempotently_and_supports_batch_and_stream_reads(
    spark, events, tmp_path
):
    table_dir = tmp_path / "it's json"
    table_dir.mkdir()
    (table_dir / "1.json").write_text('{"eventId":"a","appData":{"name":"app"}}\n')
    catalog.register_events(spark, "landing.events", table_dir)
    catalog.register_events(spark, "landing.events", table_dir)
    assert spark.catalog.getTable("landing.events").tableType == "EXTERNAL"
    assert spark.table("landing.events").schema == EVENT_SCHEMA
    assert collect_rows(
        catalog.read_catalog_table(spark, "landing.events").select(
            "eventid", "appdata.name"
        )
    ) == [("a", "app")]

    (table_dir / "2.json").write_text('{"eventId":"b"}\n')
    assert catalog.read_catalog_table(spark, "landing.events").count() == 2
    start_flatten(spark, events.settings(table="landing.events")).awaitTermination()
    assert read_output_event_ids(spark, events) == ["a", "b"]


def test_kafka_messages_are_read_as_raw_records(spark, stream, tmp_path):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages = [
        (b"k", b'{"eventId":"a"}', 0, 5, START),
        (None, None, 1, 5, START),
        (b"k", b"{", 0, 6, START),
    ]
    spark.createDataFrame(messages, schema).write.parquet(str(tmp_path / "topic"))
    catalog.register_kafka_view(
        spark.readStream.schema(schema).parquet(str(tmp_path / "topic")), "topic"
    )
    start_flatten(
        spark, stream.settings(table="topic", max_records_per_shard=1)
    ).awaitTermination()
    assert read_output_event_ids(spark, stream) == ["a"]
    quarantine = read_quarantine(spark, stream.output).select(
        "seq_no", "shard", "verdict"
    )
    assert_rows(
        quarantine, [(5 * 65_536 + 1, 1, "blank"), (6 * 65_536, 0, "malformed")]
    )
