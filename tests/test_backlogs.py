"""A larger backlog increases the number of tasks and batches, not the task size or the number of payload copies."""

import json

import pytest

from millrace.analysis.landing import reconcile
from millrace.operators import spread
from millrace.plans.ingest import FLAT_EVENTS, reconcile_flatten_output
from millrace.sinks.files import FileSink
from millrace.sinks.formats import CSV, JSON
from millrace.streaming import ingest, raw
from millrace.streaming.capping import with_part_index
from millrace.streaming.job import EVENTS, StreamJob, read_quarantine
from tests.builders import FakeStreamSource, make_dataframe, record, write_tables
from tests.compare import assert_rows
from tests.crashes import crash_before_move
from tests.volumes import (
    build_sized_record,
    cached_rows_per_task,
    shuffled_bytes,
    spooled_records,
)

RECORDS_PER_TASK = 100
TWO_SHARD_RECORDS = [
    build_sized_record(index, 10, shard=index // 12) for index in range(16)
]
SEQ_NOS_ABOVE_CAP = list(range(5, 12))


@pytest.fixture
def stream(spark, tmp_path):
    return FakeStreamSource(spark, tmp_path, "stream_records")


@pytest.fixture
def backlog(spark, stream, monkeypatch):
    """Send a single row group that exceeds the combined per-task payload limit of all cores."""
    monkeypatch.setattr(
        spread, "MAX_PAYLOAD_BYTES_PER_TASK", RECORDS_PER_TASK * 1000, raising=False
    )
    records = [
        build_sized_record(n, 1000)
        for n in range(2 * RECORDS_PER_TASK * spark.sparkContext.defaultParallelism)
    ]
    stream.send(records)
    return records


@pytest.fixture
def run_capped(spark, stream):
    """Provide a runner that caps shards of 12 and 4 records at 5 per batch and returns the spooled sequence numbers."""
    stream.send(TWO_SHARD_RECORDS)
    settings = stream.settings(max_records_per_shard=5)

    def run(start_job, *options):
        with spooled_records() as seq_nos:
            start_job(spark, settings, *options).awaitTermination()
        return sorted(seq_nos)

    return run


def test_backlog_copy_with_declared_schema_respects_task_size_limit(
    spark, stream, backlog
):
    with cached_rows_per_task(ingest) as counts:
        ingest.start_copy(spark, stream.settings()).awaitTermination()
    assert max(counts) <= RECORDS_PER_TASK
    events = FileSink(spark, stream.output / EVENTS, JSON).read("eventid string")
    assert events.count() == events.distinct().count() == len(backlog)


@pytest.mark.parametrize("matching", ["events/part-", "quarantine/_receipts"])
def test_uncached_flatten_resumes_after_crash(spark, stream, monkeypatch, matching):
    monkeypatch.setattr(spread, "MAX_PAYLOAD_BYTES_PER_TASK", 1)
    # The malformed payload is synthetic test data.
    stream.send(
        [
            record(1, {"eventId": "a"}),
            record(2, "{"),
            record(2, "{"),
            record(None, {"eventId": "b"}),
        ]
    )
    with crash_before_move(matching):
        ingest.start_flatten(spark, stream.settings()).awaitTermination()
    ingest.start_flatten(spark, stream.settings()).awaitTermination()
    assert_rows(
        FileSink(spark, stream.output / EVENTS, CSV)
        .read(FLAT_EVENTS)
        .select("eventid"),
        [("a",), ("b",)],
    )
    assert_rows(
        read_quarantine(spark, stream.output).select("seq_no", "payload"),
        [(2, "{")] * 2,
    )


def test_payloads_within_task_limit_are_not_shuffled(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(10 * cores, numPartitions=cores).selectExpr(
        "id AS seq_no", "'{}' AS payload"
    )
    assert spread.repartition_by_payload_size(partitioned_df) is partitioned_df


@pytest.mark.parametrize(
    "rows", [[], [record(1) | {"payload": None}]], ids=["no records", "no payload"]
)
def test_repartition_preserves_row_count_of_zero_byte_batch(spark, rows):
    assert spread.repartition_by_payload_size(
        make_dataframe(spark, "stream_records", rows)
    ).count() == len(rows)


def test_scan_settings_partition_batches_without_changing_session_conf(spark, stream):
    num_files = 2 * spark.sparkContext.defaultParallelism
    for seq_no in range(num_files):
        stream.send([record(seq_no)])
    original_conf = spark.conf.getAll
    partition_counts = []
    settings = stream.settings(
        max_files_per_batch=num_files, once=False, interval="100 milliseconds"
    )
    job = StreamJob(spark, settings, {"spark.sql.files.maxPartitionBytes": "1m"})
    query = job.start(
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions())
    )
    try:
        query.processAllAvailable()
        assert query.id in [active.id for active in spark.streams.active]
    finally:
        query.stop()
    assert partition_counts == [num_files] and spark.conf.getAll == original_conf


def test_shard_ledger_spools_only_records_above_cap(spark, stream, run_capped):
    assert run_capped(raw.start_shard_ledger) == SEQ_NOS_ABOVE_CAP
    ledger = raw.read_shard_ledger(spark, stream.output).drop("payload_bytes")
    assert_rows(ledger, [(0, 12, 0, 11, 3, 5), (1, 4, 12, 15, 1, 4)])


def test_flatten_spools_only_records_above_cap(spark, stream, run_capped):
    assert run_capped(ingest.start_flatten) == SEQ_NOS_ABOVE_CAP
    events = FileSink(spark, stream.output / EVENTS, CSV).read(FLAT_EVENTS)
    assert_rows(
        events.select("eventid"),
        [(json.loads(row["payload"])["eventId"],) for row in TWO_SHARD_RECORDS],
    )


def test_backlog_split_into_batches_reconciles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "CATCH_UP_RECORDS_PER_SHARD", 5)
    with spooled_records() as seq_nos:
        report = reconcile_flatten_output(
            spark, write_tables(tmp_path, stream_records=TWO_SHARD_RECORDS)
        )
    assert sorted(seq_nos) == SEQ_NOS_ABOVE_CAP
    assert_rows(report, [("playback", 16, 16, 0, 0)])


def test_spooled_batches_are_fully_written_without_shuffle(spark, stream):
    cap = 150 * spark.sparkContext.defaultParallelism
    records = [
        build_sized_record(seq_no, 10 if seq_no < cap else 12_000)
        for seq_no in range(2 * cap)
    ]
    stream.send(records)
    with shuffled_bytes(spark) as shuffle_sizes:
        ingest.start_flatten(
            spark, stream.settings(max_records_per_shard=cap)
        ).awaitTermination()
    assert sum(shuffle_sizes) < 1000 * cap
    key_expr = "json_tuple(payload, 'eventType', 'eventId') AS (eventtype, eventid)"
    source_df = make_dataframe(spark, "stream_records", records).selectExpr(key_expr)
    output_df = FileSink(spark, stream.output / EVENTS, CSV).read(FLAT_EVENTS)
    assert_rows(reconcile(source_df, output_df), [("playback", 2 * cap, 2 * cap, 0, 0)])


def test_backlog_split_does_not_shuffle_payloads(spark, capsys):
    with_part_index(
        make_dataframe(spark, "stream_records", map(record, range(20))), 3
    ).explain()
    assert "Exchange" not in capsys.readouterr().out.replace("BroadcastExchange", "")


def test_backlog_split_ranks_only_seq_nos_near_boundaries(spark):
    count, cap = 1_000_000, 200_000
    records = spark.range(count, numPartitions=4).selectExpr(
        "id", "id * id AS seq_no", "int(id % 2) AS shard"
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        indexed_df = with_part_index(records, cap)
    assert 0 < sum(shuffle_sizes) < count
    assert_rows(
        indexed_df.selectExpr("count(*)", f"count_if(part = id div {2 * cap})"),
        [(count, count)],
    )


@pytest.mark.parametrize("cap", [1, 2, 3, 7])
def test_backlog_split_is_exact_with_duplicate_null_and_extreme_seq_nos(spark, cap):
    shards = {
        0: [None] * 3 + [-(2**63), 4, *[5] * 8, 6, 7, 2**63 - 1],
        None: [1, 1, 2, 3, 3],
        1: [9] * 4,
        2: [None],
    }
    expected = [
        (shard, seq_no, n // cap)
        for shard, seq_nos in shards.items()
        for n, seq_no in enumerate(seq_nos)
    ]
    rows = [
        record(seq_no, f"{n:03}", shard)
        for n, (shard, seq_no, _) in enumerate(expected)
    ]
    indexed_df = with_part_index(
        make_dataframe(spark, "stream_records", reversed(rows)), cap
    ).select("shard", "seq_no", "part", "payload")
    assert_rows(
        indexed_df,
        [(*assignment, row["payload"]) for assignment, row in zip(expected, rows)],
    )
