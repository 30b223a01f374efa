"""Replay the stored samples and events through the stateful streaming jobs and return their output tables."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.support import prepare_replay
from millrace.session import SMALL_SPLIT_CONF, session_settings
from millrace.sinks.files import FileSink
from millrace.sinks.formats import PARQUET
from millrace.sinks.tables import MergeTable
from millrace.sources.tables import read_table
from millrace.streaming import alarms, dedup, live
from millrace.streaming.job import EVENTS

Summary = TypeVar("Summary", bound=MergeTable)


def stream_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's per-minute statistics for each series, used to chart a running load test."""
    return _run_summary_stream(
        spark, data_dir, "metric_samples", live.SeriesRollup
    ).read()


def stream_throttle_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute sliding windows that contain throttled writes, with the affected deployment.

    The window length smooths out isolated bursts, and the one-minute slide keeps alert latency low.
    """
    windows_table = _run_summary_stream(
        spark, data_dir, "metric_samples", live.ThrottleWindows
    )
    return windows_table.throttled(read_table(spark, data_dir, "deployments"))


def stream_lag_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lag alarm state transitions.

    Raising or clearing an alarm requires two consecutive minutes, so transient spikes do not trigger alerts.
    """
    settings = prepare_replay(spark, data_dir, "metric_samples", "lag-alarms")
    alarms.start_lag_alarms(spark, settings).awaitTermination()
    return alarms.alarm_table(spark, settings.output).read()


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and late-arriving event counts per event-time minute and event type."""
    return _run_summary_stream(
        spark, data_dir, "device_events", live.EventCounts
    ).read()


def stream_device_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per device, for looking up its firmware and user without scanning the history."""
    return _run_summary_stream(
        spark, data_dir, "device_events", live.DeviceState
    ).read()


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions with their error counts, split on inactivity gaps longer than 30 minutes."""
    return _run_summary_stream(
        spark, data_dir, "device_events", live.DeviceSessions
    ).read()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events deduplicated by event ID, so that retries do not inflate counts."""
    settings = prepare_replay(spark, data_dir, "device_events", "dedup")
    dedup.start_dedup(spark, settings).awaitTermination()
    read_schema = "eventid string, eventtype string, udid string, timestamp bigint, ingestiontimestamp bigint"
    return FileSink(spark, f"{settings.output}/{EVENTS}", PARQUET).read(read_schema)


def _run_summary_stream(
    spark: SparkSession, data_dir: str, source: str, summary: type[Summary]
) -> Summary:
    settings = prepare_replay(spark, data_dir, source, summary.__name__)
    table = summary(spark, settings.output)
    with session_settings(spark, SMALL_SPLIT_CONF):
        live.start_incremental_merge(settings, table).awaitTermination()
    return table
