"""Ingest jobs that write a stream of events as flat CSV or nested JSON.

Each reads a catalog table of raw records or events. Under its output directory it writes ``events`` and, where
applicable, ``quarantine`` (records that fail schema validation) and its progress in ``metrics`` and ``batches``.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from millrace.analysis.preview import show_batch
from millrace.functions.clock import time_parts
from millrace.functions.paths import quoted
from millrace.limits import CATCH_UP_RECORDS_PER_SHARD
from millrace.operators.decode import (
    filter_accepted,
    decode,
    select_decoded_events,
    keep_rejected_payloads,
    filter_rejected,
    build_validation_schema,
)
from millrace.operators.flatten import flatten
from millrace.operators.respell import decode_in_any_case
from millrace.operators.routing import route_event_types, route_column
from millrace.operators.spread import (
    has_oversized_split,
    repartition_by_nonempty_splits,
    repartition_by_payload_size,
)
from millrace.session import PAYLOAD_SPLITS, cached
from millrace.sinks.formats import CSV, JSON, PARQUET, Format
from millrace.sources.catalog import declared_payload_schema
from millrace.streaming.inferred import start_inferred_copy
from millrace.streaming.job import EVENTS, QUARANTINE, JobSettings, StreamJob, Transform
from millrace.streaming.progress import ProgressReporter

NESTED_COPY = "nested"


@dataclass(frozen=True)
class IngestOptions:
    """Options shared by all ingest jobs.

    ``partition_keys`` are output columns, or 'year', 'month', 'day' and 'hour' derived from event time, which unlike
    processing time puts a replayed event in the same partition. Without keys the output is unpartitioned.
    ``any_key_case`` matches top-level keys to the declared schema case-insensitively.
    ``report_progress`` stores each batch's input, output and duration metrics for the health queries.
    ``show_batches`` prints each batch's schema, three sample rows, and the inferred schema of its payloads.
    ``commit_log`` commits files through a log that Spark's readers follow, instead of renaming them into place. This
    suits many partitions on an object store. It requires an event table, one output, and no reports or previews.
    """

    partition_keys: Sequence[str] = ()
    any_key_case: bool = False
    report_progress: bool = False
    show_batches: bool = False
    commit_log: bool = False


DEFAULT_OPTIONS = IngestOptions()


class _Output(NamedTuple):
    folder: str
    file_format: Format
    shape: Transform
    partition_keys: Sequence[str]


def start_flatten(
    spark: SparkSession, settings: JobSettings, options: IngestOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Flatten every event and append it as CSV, with dotted field paths as the header.

    Batches of raw records are capped at 200,000 records per shard unless the settings specify another cap.
    """
    if (
        not settings.max_records_per_shard
        and declared_payload_schema(spark, settings.table) is not None
    ):
        settings = replace(settings, max_records_per_shard=CATCH_UP_RECORDS_PER_SHARD)
    output = _Output(EVENTS, CSV, flatten, options.partition_keys)
    return _start_ingest(
        spark, settings, options, output, may_skip_cache=not options.any_key_case
    )


def start_route(
    spark: SparkSession,
    settings: JobSettings,
    event_types: str,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Flatten the events matching the comma-separated ``event_types`` and append them as CSV to one directory."""
    output = _Output(EVENTS, CSV, flatten, options.partition_keys)
    return _start_ingest(spark, settings, options, output, event_types=event_types)


def start_copy(
    spark: SparkSession,
    settings: JobSettings,
    infer_schema: bool = False,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Append events as nested JSON Lines, keeping the declared fields or, with ``infer_schema``, all fields."""
    if not infer_schema:
        return _start_ingest(
            spark,
            settings,
            options,
            _Output(EVENTS, JSON, _identity, options.partition_keys),
        )
    if options.any_key_case or options.show_batches or options.commit_log:
        raise ValueError(
            "without a declared schema, only partition keys and progress reports apply"
        )
    return start_inferred_copy(
        spark, settings, options.partition_keys, options.report_progress
    )


def start_fan_out(
    spark: SparkSession,
    settings: JobSettings,
    routes: Sequence[str],
    options: IngestOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Write flat CSV partitioned by route, and a nested JSON copy of the same batches to ``nested``.

    Each of ``routes`` is an event type; all other events share the route 'other'.
    """

    def flatten_with_route(events: DataFrame) -> DataFrame:
        return flatten(events).withColumn("route", route_column(routes))

    routed_output = _Output(
        EVENTS, CSV, flatten_with_route, ("route", *options.partition_keys)
    )
    nested_output = _Output(NESTED_COPY, JSON, _identity, options.partition_keys)
    return _start_ingest(spark, settings, options, routed_output, nested_output)


def _start_ingest(
    spark: SparkSession,
    settings: JobSettings,
    options: IngestOptions,
    *outputs: _Output,
    event_types: str | None = None,
    may_skip_cache: bool = False,
) -> StreamingQuery:
    """Decode each batch once and write its events, optionally filtered by ``event_types``, to every output.

    A job that writes all events to one output can set ``may_skip_cache`` to bypass the cache for batches with an
    oversized split. Raw records are then decoded without a shuffle, and a cheaper second pass finds those to quarantine.
    """
    payload_schema = declared_payload_schema(spark, settings.table)
    is_raw = payload_schema is not None
    job = StreamJob(spark, settings, PAYLOAD_SPLITS if is_raw else None)
    is_batch_reused = (
        is_raw or len(outputs) > 1 or options.report_progress or options.show_batches
    )

    def filter_event_types(events: DataFrame) -> DataFrame:
        return (
            events
            if event_types is None
            else route_event_types(events, event_types).drop("entry_index")
        )

    if options.commit_log:
        if is_batch_reused:
            raise ValueError(
                "a commit log needs a table of events, one output, and no other reports"
            )
        folder, file_format, _, partition_keys = outputs[0]
        return job.start_logged(
            folder,
            file_format,
            partition_keys,
            lambda events: _prepare_output(
                filter_event_types(events), outputs[0], partition_keys
            ),
        )

    decode_fn = decode_in_any_case if options.any_key_case else decode
    sinks = [
        job.sink(output.folder, output.file_format, output.partition_keys)
        for output in outputs
    ]
    quarantine_sink = job.sink(QUARANTINE, PARQUET)
    progress = ProgressReporter(job, options.report_progress)

    def write_batch(
        batch: DataFrame, batch_id: int, split_sizes: Sequence[int] = ()
    ) -> None:
        write_fn = (
            write_uncached
            if may_skip_cache and has_oversized_split(split_sizes)
            else write_cached
        )
        write_fn(batch, batch_id, split_sizes)

    def write_cached(
        batch: DataFrame, batch_id: int, split_sizes: Sequence[int]
    ) -> None:
        decoded = (
            keep_rejected_payloads(
                decode_fn(
                    repartition_by_payload_size(batch, split_sizes), payload_schema
                )
            )
            if is_raw
            else batch
        )
        if options.show_batches:
            preview_dfs = (
                (select_decoded_events(decoded), batch) if is_raw else (batch,)
            )
            show_batch(f"{settings.name}, batch {batch_id}", *preview_dfs)
        if is_raw and event_types is not None:
            decoded = decoded.filter(
                isnull("decoded")
                | col("decoded.eventtype").isin(event_types.split(","))
            )
        events = filter_event_types(
            select_decoded_events(decoded) if is_raw else decoded
        )
        cache_context = (
            cached(decoded if is_raw else events) if is_batch_reused else nullcontext()
        )
        with cache_context, progress.measuring(batch, events, batch_id):
            for output, sink in zip(outputs, sinks):
                sink.append(
                    _prepare_output(events, output, options.partition_keys), batch_id
                )
            if is_raw:
                quarantine_sink.append(filter_rejected(decoded), batch_id)

    def write_uncached(
        batch: DataFrame, batch_id: int, split_sizes: Sequence[int]
    ) -> None:
        events = select_decoded_events(
            decode(repartition_by_nonempty_splits(batch, split_sizes), payload_schema)
        )
        validated = decode(batch, build_validation_schema(payload_schema))
        if options.show_batches:
            show_batch(f"{settings.name}, batch {batch_id}", events, batch)
        with progress.measuring(batch, filter_accepted(validated), batch_id):
            sinks[0].append(
                _prepare_output(events, outputs[0], options.partition_keys), batch_id
            )
            quarantine_sink.append(filter_rejected(validated), batch_id)

    return job.start(write_batch, sized=is_raw)


def _prepare_output(
    events: DataFrame, output: _Output, partition_keys: Sequence[str]
) -> DataFrame:
    """Transform events for one output, rebalancing on any partition keys so each task does not write to every partition."""
    if not partition_keys:
        return output.shape(events)
    time_columns = {
        key: column
        for key, column in time_parts("timestamp").items()
        if key in partition_keys
    }
    keyed = events.withColumns(
        {
            key: column
            for key, column in time_columns.items()
            if key not in events.columns
        }
    )
    return output.shape(keyed).hint("rebalance", *map(quoted, output.partition_keys))


def _identity(events: DataFrame) -> DataFrame:
    return events
