"""Run the ingest and archive jobs over the stored tables and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import ArrayType, StructType

from millrace.analysis import landing
from millrace.analysis.metrics import stream_periods
from millrace.archive import backfill, compact_csv
from millrace.functions.clock import TIME_PARTS
from millrace.limits import CATCH_UP_RECORDS_PER_SHARD
from millrace.operators import routing
from millrace.operators.decode import (
    decode_strictly,
    decode_leniently,
    select_decoded_events,
)
from millrace.operators.flatten import flat_schema, flatten
from millrace.operators.spread import spread
from millrace.plans.support import build_event_listing, prepare_replay
from millrace.schema import BIGINT, EVENT_SCHEMA, INT, STRING, TABLE_SCHEMAS, struct
from millrace.session import work_folder
from millrace.sinks.files import FileSink
from millrace.sinks.formats import CSV, JSON, Format
from millrace.sources.tables import read_table
from millrace.streaming import inferred, ingest, raw
from millrace.streaming.job import EVENTS, JobSettings
from millrace.streaming.progress import progress_totals, read_progress

NESTED_EVENTS = TABLE_SCHEMAS["device_events"]
FLAT_EVENTS = flat_schema(NESTED_EVENTS)

LOAD_TEST_EVENT_TYPES = "testevent"
WATCHED_TYPES = "heartbeat,error,error, playback,signup"
ROUTES = ("playback", "error", "testevent", "signup")


def flatten_stream_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flatten job over the raw stream and return the events in its CSV output.

    Warehouses and spreadsheets can load flat CSV without support for nested data.
    """
    settings = prepare_replay(spark, data_dir, "stream_records", "flatten")
    ingest.start_flatten(spark, settings).awaitTermination()
    return build_event_listing(_read_output_events(spark, settings, CSV, FLAT_EVENTS))


def reconcile_flatten_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flatten job and reconcile its CSV output against the valid source events, per event type.

    Sufficient throughput does not guarantee complete and correct output.
    The source events are decoded with a different parser from the job's, so decoding bugs are also detected.
    """
    settings = prepare_replay(spark, data_dir, "stream_records", "flatten")
    ingest.start_flatten(spark, settings).awaitTermination()
    expected_df = select_decoded_events(
        decode_strictly(
            spread(read_table(spark, data_dir, "stream_records"), "seq_no"),
            EVENT_SCHEMA,
        )
    )
    return landing.reconcile(
        flatten(expected_df), _read_output_events(spark, settings, CSV, FLAT_EVENTS)
    )


def route_stream_to_csv(
    spark: SparkSession, data_dir: str, event_types: str = LOAD_TEST_EVENT_TYPES
) -> DataFrame:
    """Run the route job over the raw stream and return the events in its CSV output.

    By default it selects load test events, so they can be counted separately from production traffic.
    """
    settings = prepare_replay(spark, data_dir, "stream_records", "route")
    ingest.start_route(spark, settings, event_types).awaitTermination()
    return build_event_listing(_read_output_events(spark, settings, CSV, FLAT_EVENTS))


def copy_stream_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the copy job over the raw stream and return the events in its JSON output.

    Stream retention is one day; the copy is a validated archive for consumers that need the nested structure.
    """
    settings = prepare_replay(spark, data_dir, "stream_records", "copy")
    ingest.start_copy(spark, settings).awaitTermination()
    return build_event_listing(
        flatten(_read_output_events(spark, settings, JSON, NESTED_EVENTS))
    )


def copy_stream_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the copy job with schema inference and return selected declared and undeclared fields of each record.

    This preserves fields that new client versions send before they are added to the schema.
    """
    settings = prepare_replay(spark, data_dir, "stream_records", "copy")
    ingest.start_copy(spark, settings, infer_schema=True).awaitTermination()
    read_schema = struct(
        eventId=STRING,
        eventType=STRING,
        userId=STRING,
        sessionId=STRING,
        geo=struct(zone=STRING),
        rollout=struct(arm=STRING),
        tags=ArrayType(STRING),
        event=struct(tracks=ArrayType(struct())),
    )
    return decode_leniently(
        inferred.read_copied_lines(spark, settings.output), read_schema
    ).selectExpr(
        "decoded.eventId AS eventid",
        "decoded.eventType AS eventtype",
        "decoded.userId AS userid",
        "decoded.sessionId AS sessionid",
        "decoded.geo.zone AS geo_zone",
        "decoded.rollout.arm AS rollout_arm",
        "array_size(decoded.tags) AS tag_count",
        "array_size(decoded.event.tracks) AS track_count",
    )


def relationalize_stream_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relationalize job over the raw stream and return the size of each output table.

    The job makes schemaless JSON, including arrays, queryable with plain SQL.
    """
    settings = prepare_replay(spark, data_dir, "stream_records", "relationalize")
    inferred.start_relationalize(spark, settings).awaitTermination()
    return inferred.relational_table_sizes(spark, settings.output)


def bounded_batch_catchup(
    spark: SparkSession,
    data_dir: str,
    max_records_per_shard: int = CATCH_UP_RECORDS_PER_SHARD,
) -> DataFrame:
    """Read the whole stream in micro-batches limited by ``max_records_per_shard`` and return per-shard totals.

    The limit prevents the first batch after an outage from reading the entire backlog.
    """
    settings = prepare_replay(
        spark,
        data_dir,
        "stream_records",
        "catch-up",
        max_records_per_shard=max_records_per_shard,
    )
    raw.start_shard_ledger(spark, settings).awaitTermination()
    return raw.read_shard_ledger(spark, settings.output)


def hourly_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by event-time hour and return each partition's row count and time range.

    Partition pruning then lets time-range queries avoid a full scan.
    """
    settings = prepare_replay(spark, data_dir, "device_events", "copy")
    options = ingest.IngestOptions(partition_keys=TIME_PARTS, commit_log=True)
    ingest.start_copy(spark, settings, options=options).awaitTermination()
    read_schema = struct(timestamp=BIGINT, **dict.fromkeys(TIME_PARTS, INT))
    output_df = _read_output_events(spark, settings, JSON, read_schema)
    return output_df.groupBy(*TIME_PARTS).agg(
        count("*").alias("events"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def fan_out_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fan-out job over the events and return per-route row counts for both outputs.

    The counts must match because different teams consume the CSV and nested JSON outputs.
    """
    settings = prepare_replay(spark, data_dir, "device_events", "fan-out")
    ingest.start_fan_out(spark, settings, ROUTES).awaitTermination()
    csv_df = _read_output_events(
        spark, settings, CSV, StructType([*FLAT_EVENTS, *struct(route=STRING)])
    )
    json_df = FileSink(spark, f"{settings.output}/{ingest.NESTED_COPY}", JSON).read(
        NESTED_EVENTS
    )
    csv_counts_df = csv_df.groupBy("route").agg(
        count("*").alias("csv_rows"), count_distinct("eventid").alias("event_ids")
    )
    json_counts_df = json_df.groupBy(routing.route_column(ROUTES).alias("route")).agg(
        count("*").alias("json_rows")
    )
    return (
        csv_counts_df.join(json_counts_df, "route", "full")
        .fillna(0)
        .select("route", "csv_rows", "json_rows", "event_ids")
    )


def live_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the route job with progress reporting enabled and return the totals of its progress metrics.

    The samples use the ``metric_samples`` schema, so a job can be charted without external monitoring.
    """
    settings = prepare_replay(spark, data_dir, "device_events", "route")
    ingest.start_route(
        spark,
        settings,
        LOAD_TEST_EVENT_TYPES,
        ingest.IngestOptions(report_progress=True),
    ).awaitTermination()
    return progress_totals(read_progress(spark, settings.output))


def self_reported_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flatten job with progress reporting enabled and return its read metrics per minute.

    The read widgets and load test reports use these series, so a load test needs no external monitoring.
    """
    settings = prepare_replay(spark, data_dir, "stream_records", "flatten")
    ingest.start_flatten(
        spark, settings, ingest.IngestOptions(report_progress=True)
    ).awaitTermination()
    samples_df = read_progress(spark, settings.output)
    return stream_periods(
        samples_df, read_records="sum", read_bytes="sum", read_lag_ms="max"
    )


def route_event_types(
    spark: SparkSession, data_dir: str, event_types: str = WATCHED_TYPES
) -> DataFrame:
    """Return the stored events that match ``event_types``, with the index of the matching entry.

    This previews how a route job would handle the list, including extra whitespace and duplicate entries.
    """
    routed_df = routing.route_event_types(
        read_table(spark, data_dir, "device_events"), event_types
    )
    return routed_df.selectExpr(
        "entry_index",
        "eventtype",
        "eventid",
        "udid",
        "timestamp",
        "event.action AS event_action",
    )


def flatten_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a flattened table from the stored events and return its rows.

    Historical data that predates the streaming job can then be queried in the same way as new data.
    """
    return build_event_listing(
        backfill(
            read_table(spark, data_dir, "device_events"), work_folder(spark, "backfill")
        )
    )


def compact_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed CSV files into a table and return its rows.

    A ten-second trigger interval produces thousands of small files a day, some of them duplicates.
    """
    return build_event_listing(
        compact_csv(
            read_table(spark, data_dir, "landed_files"), work_folder(spark, "compact")
        )
    )


def landed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the landed CSV files per hour, including counts of empty and replayed files.

    Use this to decide when compaction is worthwhile.
    """
    return landing.file_report(read_table(spark, data_dir, "landed_files"))


def _read_output_events(
    spark: SparkSession, settings: JobSettings, file_format: Format, schema: StructType
) -> DataFrame:
    return FileSink(spark, f"{settings.output}/{EVENTS}", file_format).read(schema)
