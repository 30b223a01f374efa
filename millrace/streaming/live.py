"""Incrementally maintained aggregates over streaming metric samples and events.

Samples can arrive hours late and events days late, and all must be counted. A watermark would drop them, and without
one a streaming aggregation's state is unbounded. The stored table is therefore the only state: each batch is
aggregated and merged into the affected buckets.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.analysis.metrics import period, stream_samples
from millrace.functions.clock import (
    DAY_S,
    HOUR_S,
    floor_div,
    in_calendar,
    period_start,
    plus_seconds,
)
from millrace.functions.series import dims_text, is_measured, percent, value_of
from millrace.limits import PERIOD_S
from millrace.session import SMALL_SPLIT_CONF, session_settings
from millrace.sinks.tables import MergeTable, time_bucket
from millrace.streaming.job import JobSettings, StreamJob

THROTTLE_WINDOW_PERIODS = 5
SESSION_GAP_MS = 1_800_000


def start_incremental_merge(settings: JobSettings, table: MergeTable) -> StreamingQuery:
    """Merge each input batch into ``table`` exactly once."""
    job = StreamJob(table.spark, settings)
    return job.start(
        lambda batch_df, batch_id: table.merge(batch_df, job.consumer_id, batch_id),
        table.prepare,
    )


class SeriesRollup(MergeTable):
    """The count, sum, mean and maximum of every metric series per period."""

    schema = (
        "namespace string, metric string, dims_text string, period_start timestamp, "
        "samples bigint, sum_value double, avg_value double, max_value double"
    )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        series_keys = ("namespace", "metric", dims_text().alias("dims_text"))
        return source_df.filter(is_measured()).select(
            *series_keys, period(), *_initial_stats_columns()
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("namespace", "metric", "dims_text", "period_start").agg(
            *_merge_stats_columns()
        )

    def bucket(self) -> Column:
        return time_bucket("period_start", HOUR_S)


class BatchLoadRollup(MergeTable):
    """Metrics per stream and period, updated by numbered batch loads rather than a streaming query.

    ``first_load`` and ``last_load`` show which periods were corrected by late samples, and when.
    """

    schema = (
        "stream_name string, metric string, period_start timestamp, "
        "samples bigint, sum_value double, avg_value double, max_value double, first_load int, last_load int"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, rewrite=True)

    def submit(self, samples_df: DataFrame, load_id: int) -> None:
        """Upsert the load's per-period aggregates. Does nothing if ``load_id`` has already been merged."""
        with session_settings(self.spark, SMALL_SPLIT_CONF):
            self.merge(
                self.prepare(samples_df.withColumn("load", lit(load_id))),
                writer=f"load-{load_id}",
            )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        load_ids = (col("load").alias("first_load"), col("load").alias("last_load"))
        return stream_samples(source_df).select(
            "stream_name", "metric", period(), *_initial_stats_columns(), *load_ids
        )

    def combine(self, df: DataFrame) -> DataFrame:
        load_ids = (
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        return df.groupBy("stream_name", "metric", "period_start").agg(
            *_merge_stats_columns(), *load_ids
        )

    def bucket(self) -> Column:
        return time_bucket("period_start", HOUR_S)


class ThrottleWindows(MergeTable):
    """Throttled and attempted writes per stream, over a five-period window that slides by one period."""

    schema = "stream_name string, window_start timestamp, put_throttled double, put_total double"

    def prepare(self, source_df: DataFrame) -> DataFrame:
        latest_start = period_start("ts", PERIOD_S)
        window_starts = array(
            *(
                plus_seconds(latest_start, -i * PERIOD_S)
                for i in range(THROTTLE_WINDOW_PERIODS)
            )
        )
        return stream_samples(source_df, "put_throttled", "put_total").select(
            "stream_name",
            explode(window_starts).alias("window_start"),
            value_of("put_throttled").alias("put_throttled"),
            value_of("put_total").alias("put_total"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("put_throttled", "put_total"))
        return df.groupBy("stream_name", "window_start").agg(*sums)

    def bucket(self) -> Column:
        return time_bucket("window_start", HOUR_S)

    def throttled(self, deployments_df: DataFrame) -> DataFrame:
        """Return the windows with throttled writes, enriched with each stream's job name and shard count."""
        windows_df = (
            self.read()
            .filter(col("put_throttled") > 0)
            .join(deployments_df, "stream_name", "left")
        )
        pct = percent("put_throttled", "put_total").alias("throttled_pct")
        return windows_df.select(
            "stream_name",
            "window_start",
            "job_name",
            "shards",
            "put_throttled",
            "put_total",
            pct,
        )


class EventCounts(MergeTable):
    """Event counts per type and minute of device time. Events ingested after their minute ends also count as late."""

    schema = (
        "period_start timestamp, eventtype string, events bigint, late_events bigint"
    )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        minute = period_start(timestamp_millis("timestamp"), PERIOD_S)
        is_late = col("ingestiontimestamp") >= unix_millis(minute) + PERIOD_S * 1000
        return source_df.filter(in_calendar("timestamp")).select(
            minute.alias("period_start"),
            "eventtype",
            _indicator_column(lit(True), "events"),
            _indicator_column(is_late, "late_events"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("events", "late_events"))
        return df.groupBy("period_start", "eventtype").agg(*sums)

    def bucket(self) -> Column:
        return time_bucket("period_start", DAY_S)


class DeviceState(MergeTable):
    """The latest event per device by event time. Ties are broken by the other columns, never by arrival order."""

    schema = "udid string, timestamp bigint, eventid string, eventtype string, firmware string, userid bigint"
    _STATE = ("timestamp", "eventid", "eventtype", "firmware", "userid")

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(isnotnull("udid") & isnotnull("timestamp")).select(
            "udid", *self._STATE
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("udid")
            .agg(F.max(struct(*self._STATE)).alias("state"))
            .select("udid", "state.*")
        )

    def bucket(self) -> Column:
        return self.key_bucket("udid")


class DeviceSessions(MergeTable):
    """Sessions per device, split on inactivity gaps of over 30 minutes. A late event can merge two sessions."""

    schema = "udid string, first_timestamp bigint, last_timestamp bigint, events bigint, errors bigint"

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(isnotnull("udid") & in_calendar("timestamp")).select(
            "udid",
            col("timestamp").alias("first_timestamp"),
            col("timestamp").alias("last_timestamp"),
            _indicator_column(lit(True), "events"),
            _indicator_column(col("eventtype") == "error", "errors"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        # Intervals that start within the same gap-sized slot always share a session. Pre-aggregating them before the
        # shuffle limits the window's input to 48 rows per device per day, regardless of event volume.
        slots_df = self._joined(df, floor_div(col("first_timestamp"), SESSION_GAP_MS))
        device_window = Window.partitionBy("udid").orderBy("first_timestamp")
        previous_end = F.max("last_timestamp").over(
            device_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = slots_df.withColumn(
            "opens", col("first_timestamp") - previous_end > SESSION_GAP_MS
        )
        sessionized_df = flagged_df.withColumn(
            "session", count_if("opens").over(device_window)
        )
        return self._joined(sessionized_df, col("session"))

    def bucket(self) -> Column:
        return self.key_bucket("udid")

    @staticmethod
    def _joined(intervals_df: DataFrame, group_key: Column) -> DataFrame:
        bounds = (
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
        )
        sums = (F.sum(name).alias(name) for name in ("events", "errors"))
        return (
            intervals_df.groupBy("udid", group_key.alias("_group"))
            .agg(*bounds, *sums)
            .drop("_group")
        )


def _indicator_column(condition: Column, name: str) -> Column:
    return when(condition, 1).otherwise(0).cast("bigint").alias(name)


def _initial_stats_columns() -> list[Column]:
    return [
        _indicator_column(lit(True), "samples"),
        *(col("value").alias(f"{stat}_value") for stat in ("sum", "avg", "max")),
    ]


def _merge_stats_columns() -> list[Column]:
    return [
        F.sum("samples").alias("samples"),
        F.sum("sum_value").alias("sum_value"),
        (F.sum("sum_value") / F.sum("samples")).alias("avg_value"),
        F.max("max_value").alias("max_value"),
    ]
