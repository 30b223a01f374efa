"""Shared streaming job infrastructure: settings, starting position, and micro-batch sizing and IDs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from millrace.limits import BATCH_INTERVAL_MS
from millrace.schema import STRING, TABLE_SCHEMAS, struct
from millrace.session import WIDE_ROW_CONF, read_with_settings, session_settings
from millrace.sinks.files import FileSink
from millrace.sinks.formats import PARQUET, Format
from millrace.sources.catalog import stream_by_name
from millrace.storage import Folder
from millrace.streaming.capping import (
    BatchHandler,
    ShardBatchLimiter,
    SizedBatchHandler,
)

EARLIEST = "earliest"
LATEST = "latest"

# Subdirectories of a job's output directory.
EVENTS = "events"
QUARANTINE = "quarantine"

# By default, Spark skips files more than a week older than the newest file read, such as restored files. Overriding the
# maxFileAge source option reintroduces that risk in exchange for tracking fewer files.
NO_FILE_EXPIRY = {"maxFileAge": "3650000d"}

EXCLUDE_ALL_FILES_FILTER = "_metadata.file_size < 0"

Transform = Callable[[DataFrame], DataFrame]
WriterFactory = Callable[[DataFrame], DataStreamWriter]


@dataclass(frozen=True)
class JobSettings:
    """Settings for a job's source catalog ``table`` and its ``output`` and ``checkpoint`` locations.

    ``start`` is the starting position when there is no checkpoint: at the 'earliest' record, or after the 'latest'.
    With ``once``, the job processes all available data and stops; otherwise it triggers a batch every ``interval``.
    ``max_bytes_per_batch`` overrides ``max_files_per_batch``. ``max_records_per_shard`` applies to raw records and
    is enforced even if a single file exceeds it. ``source_options`` are passed through to the Spark source.
    """

    name: str
    table: str
    output: str
    checkpoint: str
    start: str = LATEST
    interval: str = f"{BATCH_INTERVAL_MS // 1000} seconds"
    once: bool = False
    max_files_per_batch: int = 1000
    max_bytes_per_batch: int | None = None
    max_records_per_shard: int | None = None
    source_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.start not in (EARLIEST, LATEST):
            raise ValueError(
                f"start must be {EARLIEST!r} or {LATEST!r}, not {self.start!r}"
            )
        limits = (
            self.max_files_per_batch,
            self.max_bytes_per_batch,
            self.max_records_per_shard,
        )
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError("a cap on the size of a batch must be positive")


class StreamJob:
    """A streaming consumer of a table, identified across restarts by an ID stored in its checkpoint.

    ``scan_settings`` are SQL settings for this job's file scans only. The session's configuration is unaffected.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        scan_settings: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self._scan_settings = scan_settings or {}
        self._checkpoint = Folder(spark, settings.checkpoint)
        self.consumer_id: str = self._checkpoint.read_note("consumer") or uuid4().hex

    def sink(
        self, name: str, file_format: Format, partition_keys: Sequence[str] = ()
    ) -> FileSink:
        """Return a sink that writes each batch exactly once to the output subdirectory ``name``."""
        return FileSink(
            self.spark,
            f"{self.settings.output}/{name}",
            file_format,
            partition_keys,
            self.consumer_id,
        )

    def start(
        self,
        handler: BatchHandler | SizedBatchHandler,
        transform: Transform | None = None,
        stateful: bool = False,
        sized: bool = False,
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. After a crash, the last batch is replayed unchanged.

        ``transform`` is applied to the stream before it is split into batches. It is the only place where filters and
        projections are pushed down to the scan, and the only place for stateful operators, which require ``stateful``.
        With ``sized``, ``handler`` also receives the payload size in bytes of each split in a batch of raw records.
        """
        if transform:
            self._refuse_shard_cap()
        limiter = ShardBatchLimiter(
            self._checkpoint, self.settings.max_records_per_shard, handler, sized
        )
        mode = "update" if stateful else "append"

        def build_skip_writer(stream: DataFrame) -> DataStreamWriter:
            if not stateful:
                return stream.writeStream.foreachBatch(lambda batch_df, _: None)
            # A stateful operator must commit a state version for every batch, so run it with all files filtered out.
            return (
                transform(stream.filter(EXCLUDE_ALL_FILES_FILTER))
                .writeStream.outputMode(mode)
                .format("noop")
            )

        def build_writer(stream: DataFrame) -> DataStreamWriter:
            return (
                (transform(stream) if transform else stream)
                .writeStream.outputMode(mode)
                .foreachBatch(limiter)
            )

        return self._run(build_writer, build_skip_writer)

    def start_logged(
        self,
        name: str,
        file_format: Format,
        partition_keys: Sequence[str],
        transform: Transform,
    ) -> StreamingQuery:
        """Write the transformed stream directly to the output subdirectory ``name`` using Spark's native file sink.

        No files are moved, however many partitions a batch touches. The sink's metadata log lists the files of
        committed batches. Spark readers honor the log; other readers may also see files from failed attempts.
        """
        self._refuse_shard_cap()

        def build_writer(stream: DataFrame) -> DataStreamWriter:
            writer = file_format.stream_writer(transform(stream)).partitionBy(
                *partition_keys
            )
            return writer.option("path", f"{self.settings.output}/{name}")

        return self._run(
            build_writer,
            lambda stream: build_writer(stream.filter(EXCLUDE_ALL_FILES_FILTER)),
        )

    def _run(
        self, build_writer: WriterFactory, build_skip_writer: WriterFactory
    ) -> StreamingQuery:
        """Start the query. A new consumer starting at 'latest' first commits the backlog without reading it."""
        settings = self.settings
        if not self._checkpoint.exists("consumer"):
            if settings.start == LATEST:
                self._named(build_skip_writer(self._open())).trigger(
                    availableNow=True
                ).start().awaitTermination()
            self._checkpoint.write_note("consumer", self.consumer_id)

        if settings.max_bytes_per_batch:
            stream = self._open(maxBytesPerTrigger=str(settings.max_bytes_per_batch))
        else:
            stream = self._open(maxFilesPerTrigger=str(settings.max_files_per_batch))
        trigger = (
            {"availableNow": True}
            if settings.once
            else {"processingTime": settings.interval}
        )
        # The query runs in a cloned session, which retains these settings after the block exits.
        with session_settings(self.spark, {**WIDE_ROW_CONF, **self._scan_settings}):
            return self._named(build_writer(stream)).trigger(**trigger).start()

    def _refuse_shard_cap(self) -> None:
        if self.settings.max_records_per_shard:
            raise ValueError(
                "max_records_per_shard applies only to jobs that read raw records"
            )

    def _open(self, **rate_limits: str) -> DataFrame:
        options = NO_FILE_EXPIRY | dict(self.settings.source_options) | rate_limits
        read = partial(stream_by_name, table=self.settings.table, **options)
        return read_with_settings(self.spark, self._scan_settings, read)

    def _named(self, writer: DataStreamWriter) -> DataStreamWriter:
        # Query names must be unique within a session, and several consumers may run the same type of job.
        named_writer = writer.queryName(f"{self.settings.name}-{uuid4().hex[:8]}")
        return named_writer.option("checkpointLocation", self._checkpoint / "query")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the original records quarantined under ``output_dir``, along with their rejection reasons."""
    schema = StructType(
        [*TABLE_SCHEMAS["stream_records"], *struct(verdict=STRING, bad_fields=STRING)]
    )
    return FileSink(spark, f"{output_dir}/{QUARANTINE}", PARQUET).read(schema)
