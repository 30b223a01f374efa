"""Tests for how many times a job scans a batch. All payloads, including malformed ones, are synthetic test data."""

from unittest.mock import patch

import pytest

from millrace.operators import spread
from millrace.plans.ingest import FLAT_EVENTS
from millrace.sinks.files import FileSink
from millrace.sinks.formats import CSV
from millrace.streaming import dedup, ingest
from millrace.streaming.job import EVENTS, StreamJob, read_quarantine
from tests.builders import (
    FakeStreamSource,
    data_files,
    make_dataframe,
    record,
    make_records,
)
from tests.compare import assert_rows, collect_rows
from tests.crashes import delete_last_commit, losing_executors
from tests.volumes import cached_rows_per_task, count_input_rows

VALID_RECORDS = make_records(
    [{"eventId": "a"}, {"eventId": "a"}, {"eventId": "b", "a.b": [1]}]
)
INVALID_RECORDS = [
    record(7, "{"),
    record(7, "{"),
    record(None, "[]"),
    record(8, ""),
    dict.fromkeys(record(9)),
]
REJECTION_REASONS = ["malformed", "malformed", "not_object", "blank", "blank"]

SPLIT_PER_FILE_CONF = {"spark.sql.files.maxPartitionBytes": "256k"}


@pytest.fixture
def stream(spark, tmp_path):
    return FakeStreamSource(spark, tmp_path, "stream_records")


@pytest.fixture
def events(spark, tmp_path):
    return FakeStreamSource(spark, tmp_path, "device_events")


def send_events(source, *event_ids, udid="first"):
    source.send([{"eventid": event_id, "udid": udid} for event_id in event_ids])


def read_deduplicated_events(spark, source, folder=EVENTS):
    return spark.read.parquet(str(source.output / folder)).select("eventid", "udid")


def assert_rejects_are_quarantined(spark, source):
    invalid_rows = collect_rows(
        make_dataframe(spark, "stream_records", INVALID_RECORDS)
    )
    assert_rows(
        read_quarantine(spark, source.output),
        [(*row, reason, None) for row, reason in zip(invalid_rows, REJECTION_REASONS)],
    )


def test_flatten_computes_shard_counts_and_split_sizes_in_one_scan(spark, stream):
    stream.send([])
    stream.send(VALID_RECORDS + INVALID_RECORDS)
    assert count_input_rows(ingest.start_flatten(spark, stream.settings())) == 2 * len(
        VALID_RECORDS + INVALID_RECORDS
    )
    assert_rows(
        FileSink(spark, stream.output / EVENTS, CSV)
        .read(FLAT_EVENTS)
        .select("eventid"),
        zip("aab"),
    )
    assert_rejects_are_quarantined(spark, stream)


@pytest.mark.parametrize("hot_shard", [0, None])
def test_flatten_does_not_recompute_counts_or_sizes_for_a_backlog(
    spark, stream, monkeypatch, hot_shard
):
    monkeypatch.setattr(ingest, "PAYLOAD_SPLITS", SPLIT_PER_FILE_CONF)
    num_files = spark.sparkContext.defaultParallelism
    shards = [hot_shard, hot_shard, 1, 2, 3]
    for start_seq_no in range(0, 5 * num_files, 5):
        stream.send(
            [
                record(n, {"userId": n}, shard)
                for n, shard in enumerate(shards, start_seq_no)
            ]
        )
    settings = stream.settings(
        max_files_per_batch=num_files, max_records_per_shard=num_files
    )
    # Five scans: one to count, two to find the per-shard cutoffs, one to spool excess records, and one to write the rest.
    assert (
        count_input_rows(ingest.start_flatten(spark, settings))
        == 5 * len(shards) * num_files
    )
    output_df = FileSink(spark, stream.output / EVENTS, CSV).read(FLAT_EVENTS)
    assert_rows(output_df.select("userid"), zip(range(5 * num_files)))


@pytest.mark.parametrize("cap", [None, 1, 1000])
def test_sized_handler_receives_byte_sizes_of_its_input_splits(spark, stream, cap):
    for rows in (
        [record(1, "a")],
        [],
        [record(2, "bb"), record(2, "bb")],
        [record(3) | {"payload": None}],
    ):
        stream.send(rows)
    job = StreamJob(
        spark,
        stream.settings(max_files_per_batch=4, max_records_per_shard=cap),
        SPLIT_PER_FILE_CONF,
    )
    sizes_per_batch = []
    job.start(
        lambda batch_df, _, sizes: sizes_per_batch.append(sorted(sizes)), sized=True
    ).awaitTermination()
    assert sizes_per_batch == ([[1], [2], [2], [0]] if cap == 1 else [[0, 1, 4]])


def test_spooled_records_do_not_count_toward_first_batch_split_sizes(
    spark, stream, monkeypatch
):
    monkeypatch.setattr(spread, "MAX_PAYLOAD_BYTES_PER_TASK", 10)
    num_files = spark.sparkContext.defaultParallelism
    for i in range(num_files):
        stream.send([record(i, "a"), record(num_files + i, "b" * 100)])
    job = StreamJob(
        spark,
        stream.settings(max_files_per_batch=num_files, max_records_per_shard=num_files),
        SPLIT_PER_FILE_CONF,
    )
    sizes_per_batch = []
    job.start(
        lambda batch_df, _, sizes: sizes_per_batch.append(sizes), sized=True
    ).awaitTermination()
    assert sizes_per_batch[0] == [1] * num_files


def test_dedup_avoids_count_action_and_caches_counts_only_for_duplicates(spark, events):
    unique_ids = [f"event-{i}" for i in range(100)]
    send_events(events, *unique_ids, "", "", None, None)
    with cached_rows_per_task(dedup) as row_counts, patch.object(
        type(spark.range(0)), "count"
    ) as mock_count:
        dedup.start_dedup(spark, events.settings()).awaitTermination()
    mock_count.assert_not_called()
    assert sum(row_counts) == len(unique_ids) + 4 + 1
    assert_rows(
        read_deduplicated_events(spark, events),
        [(event_id, "first") for event_id in [*unique_ids, ""]],
    )
    assert_rows(
        read_deduplicated_events(spark, events, dedup.UNIDENTIFIED),
        [(None, "first")] * 2,
    )


def test_dedup_state_for_ids_seen_once_survives_empty_batches_replays_and_executor_loss(
    spark, events
):
    send_events(events, "a", "b")
    dedup.start_dedup(spark, events.settings()).awaitTermination()
    delete_last_commit(events.settings())
    send_events(events)
    send_events(events, None)
    send_events(events, "a", "b", "b", "c", "d", "d", udid="later")
    with losing_executors(spark):
        dedup.start_dedup(spark, events.settings()).awaitTermination()
    assert_rows(
        read_deduplicated_events(spark, events),
        [("a", "first"), ("b", "first"), ("c", "later"), ("d", "later")],
    )
    assert_rows(
        read_deduplicated_events(spark, events, dedup.UNIDENTIFIED), [(None, "first")]
    )
