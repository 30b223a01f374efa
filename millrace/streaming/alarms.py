"""Per-stream consumer-lag alarms that handle late samples and do not flap on single-minute spikes or dips."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from millrace.analysis.metrics import period, stream_samples
from millrace.functions.clock import HOUR_S, plus_seconds
from millrace.limits import LAG_LIMIT_MS
from millrace.session import cached
from millrace.sinks.tables import (
    TIME_BUCKETS,
    MergeTable,
    Table,
    time_bucket,
    time_buckets_between,
)
from millrace.streaming.job import JobSettings, StreamJob

ALARMS_SCHEMA = (
    "stream_name string, period_start timestamp, state string, read_lag_ms double"
)

# An actively reporting stream confirms its state well within this lookback window.
LOOKBACK_S = 900


class LagPeaks(MergeTable):
    """Maximum read lag per stream and period."""

    schema = "stream_name string, period_start timestamp, read_lag_ms double"

    def prepare(self, source: DataFrame) -> DataFrame:
        lags = stream_samples(source, "read_lag_ms")
        return lags.select("stream_name", period(), col("value").alias("read_lag_ms"))

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("stream_name", "period_start").agg(
            F.max("read_lag_ms").alias("read_lag_ms")
        )

    def bucket(self) -> Column:
        return time_bucket("period_start", HOUR_S)


def start_lag_alarms(
    spark: SparkSession, settings: JobSettings, lag_limit_ms: float = LAG_LIMIT_MS
) -> StreamingQuery:
    """Maintain a table of each stream's state changes between 'OK' and 'ALARM'.

    A late sample can add or retract a state change, which also affects later ones. Each stream in a batch is therefore
    recomputed from its earliest affected period, and only the hourly buckets since then are read and rewritten. The
    lag limit is stored in the table properties; a batch with a different limit triggers a full recompute.
    """
    job = StreamJob(spark, settings)
    peaks = LagPeaks(spark, f"{settings.output}/peaks")
    alarms = alarm_table(spark, settings.output)

    def update_alarms(batch: DataFrame, batch_id: int) -> None:
        with cached(peaks.combine(batch)) as batch_peaks:
            peaks.merge(batch_peaks, job.consumer_id, batch_id)
            earliest_s, newest_s = batch_peaks.agg(
                *(unix_seconds(agg_fn("period_start")) for agg_fn in (F.min, F.max))
            ).first()
            if newest_s is None:
                return
            properties = alarms.properties()
            newest_s = max(newest_s, properties.get("newest_s", newest_s))
            if properties.get("lag_limit_ms") == lag_limit_ms:
                buckets = time_buckets_between(
                    earliest_s - LOOKBACK_S, newest_s, HOUR_S
                )
                changes = _recompute_state_changes(
                    alarms.read_buckets(buckets),
                    batch_peaks,
                    peaks,
                    buckets,
                    lag_limit_ms,
                )
            else:
                buckets, changes = set(
                    map(str, range(TIME_BUCKETS))
                ), detect_state_changes(peaks.read(), lag_limit_ms)
            alarms.replace_buckets(
                changes,
                peaks.bucket(),
                buckets,
                lag_limit_ms=lag_limit_ms,
                newest_s=newest_s,
            )

    return job.start(update_alarms, peaks.prepare)


def alarm_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/alarms", ALARMS_SCHEMA)


def detect_state_changes(peaks: DataFrame, lag_limit_ms: float) -> DataFrame:
    """Return the periods where a stream changes state: the second consecutive one above, or within, the limit.

    Streams start as 'OK'. Periods without samples are skipped.
    """
    previous_state = lag("state", default="OK").over(_stream_period_window())
    flagged = _get_confirmed_periods(peaks, lag_limit_ms).withColumn(
        "changed", col("state") != previous_state
    )
    return flagged.filter("changed").select(
        "stream_name", "period_start", "state", "read_lag_ms"
    )


def _get_confirmed_periods(peaks: DataFrame, lag_limit_ms: float) -> DataFrame:
    """Return the periods on the same side of the limit as the previous period, with the ``state`` they confirm."""
    exceeds_limit = col("read_lag_ms") > lag_limit_ms
    state = when(
        exceeds_limit == lag(exceeds_limit).over(_stream_period_window()),
        when(exceeds_limit, "ALARM").otherwise("OK"),
    )
    return peaks.withColumn("state", state).filter(isnotnull("state"))


def _recompute_state_changes(
    changes: DataFrame,
    batch_peaks: DataFrame,
    peaks: LagPeaks,
    buckets: set[str],
    lag_limit_ms: float,
) -> DataFrame:
    """Recompute the stored ``changes`` in ``buckets``, starting at each stream's earliest period in ``batch_peaks``.

    One confirmed period in the lookback window determines a stream's state, regardless of earlier history. Older peaks
    are read only for streams without one: those that are new, had no samples, or crossed the limit in every period.
    """
    period_start = col("period_start")
    since = col("since")
    lookback_start = plus_seconds("since", -LOOKBACK_S)
    affected_streams = batch_peaks.groupBy("stream_name").agg(
        F.min("period_start").alias("since")
    )
    history = (
        peaks.read_buckets(buckets)
        .join(affected_streams, "stream_name")
        .filter(period_start >= lookback_start)
    )
    unconfirmed_streams = affected_streams.join(
        _get_confirmed_periods(history.filter(period_start < since), lag_limit_ms),
        "stream_name",
        "left_anti",
    )
    if not unconfirmed_streams.isEmpty():
        history = history.unionByName(
            peaks.read()
            .join(unconfirmed_streams, "stream_name")
            .filter(period_start < lookback_start)
        )

    unaffected = changes.join(affected_streams, "stream_name", "left").filter(
        since.isNull() | (period_start < since)
    )
    recomputed = (
        detect_state_changes(history, lag_limit_ms)
        .join(affected_streams, "stream_name")
        .filter(period_start >= since)
    )
    return unaffected.unionByName(recomputed).drop("since")


def _stream_period_window() -> WindowSpec:
    return Window.partitionBy("stream_name").orderBy("period_start")
