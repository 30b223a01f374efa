"""Queries for the eighteen health widgets. Each returns one row per minute for every job or stream."""

from pyspark.sql import DataFrame, SparkSession

from millrace.analysis.metrics import (
    compare_to_shard_limit,
    job_periods,
    stream_periods,
    stream_ratio,
    with_breaches,
)
from millrace.limits import RESOURCE_LINE
from millrace.sources.tables import read_table


def job_data_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storage bytes read and written per job. A job that stops writing while its stream is busy has stalled."""
    return job_periods(
        _samples(spark, data_dir), storage_read_bytes="sum", storage_write_bytes="sum"
    )


def job_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean heap usage of each job's Spark processes, flagging values above the 50% threshold."""
    return _compute_resource_usage(_samples(spark, data_dir), "heap")


def job_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean CPU load of each job's Spark processes, flagging values above the 50% threshold."""
    return _compute_resource_usage(_samples(spark, data_dir), "cpu")


def job_executors(spark: SparkSession, data_dir: str, allocated: int = 1) -> DataFrame:
    """Return active executors, completed stages and peak demand, flagging executor counts above ``allocated``."""
    samples = _samples(spark, data_dir)
    periods = job_periods(
        samples, executors_active="avg", stages_completed="sum", executors_needed="max"
    )
    return with_breaches(
        periods,
        allocated,
        active_breach="executors_active",
        needed_breach="executors_needed",
    )


def read_bytes(spark: SparkSession, data_dir: str, shards: int = 1) -> DataFrame:
    """Return bytes read by consumers, flagging periods above the read limit for ``shards`` shards."""
    return compare_to_shard_limit(_samples(spark, data_dir), "read_bytes", shards)


def read_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max age of the oldest unread record in milliseconds, the first sign of a consumer falling behind."""
    return stream_periods(_samples(spark, data_dir), read_lag_ms="max")


def read_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean read latency in milliseconds, which distinguishes a slow stream from a slow job."""
    return stream_periods(_samples(spark, data_dir), read_latency_ms="avg")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of records read by consumers, which measures a job's actual throughput."""
    return stream_periods(_samples(spark, data_dir), read_records="sum")


def read_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of reads that succeeded, from 0 to 1."""
    return stream_periods(_samples(spark, data_dir), read_success="avg")


def read_exceeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of reads that were throttled. Add shards or remove consumers to reduce it."""
    return stream_periods(_samples(spark, data_dir), read_exceeded="avg")


def incoming_bytes(spark: SparkSession, data_dir: str, shards: int = 1) -> DataFrame:
    """Return bytes accepted per stream, flagging periods above the write limit for ``shards`` shards."""
    return compare_to_shard_limit(_samples(spark, data_dir), "incoming_bytes", shards)


def incoming_records(spark: SparkSession, data_dir: str, shards: int = 1) -> DataFrame:
    """Return accepted record counts per stream, flagging periods above the write limit for ``shards`` shards."""
    return compare_to_shard_limit(_samples(spark, data_dir), "incoming_records", shards)


def put_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes producers attempted to write, including rejected writes."""
    return stream_periods(_samples(spark, data_dir), put_bytes="sum")


def put_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean write latency in milliseconds. Slow writes keep producers below their target rate."""
    return stream_periods(_samples(spark, data_dir), put_latency_ms="avg")


def write_exceeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of writes per sample rejected for exceeding shard limits."""
    return stream_periods(_samples(spark, data_dir), write_exceeded="avg")


def put_success_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of attempted records accepted. Below 100, a trial delivers less than its nominal load."""
    return stream_ratio(
        _samples(spark, data_dir), "put_successful", "put_total", "put_success_pct"
    )


def put_failed_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of attempted records that failed with an error."""
    return stream_ratio(
        _samples(spark, data_dir), "put_failed", "put_total", "put_failed_pct"
    )


def put_throttled_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of attempted records throttled by shard limits.

    A throttled trial is limited by shard capacity rather than by the job.
    """
    return stream_ratio(
        _samples(spark, data_dir), "put_throttled", "put_total", "put_throttled_pct"
    )


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def _compute_resource_usage(samples: DataFrame, resource: str) -> DataFrame:
    metrics = {
        f"{process}_breach": f"{resource}_{process}"
        for process in ("driver", "all", "executor_1")
    }
    return with_breaches(
        job_periods(samples, **dict.fromkeys(metrics.values(), "avg")),
        RESOURCE_LINE,
        **metrics,
    )
