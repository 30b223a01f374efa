"""Health reports beyond the per-minute charts: joined job and stream metrics, backlog, lag episodes, gaps and outliers.

Window functions here run on data already aggregated to one row per name and minute, so partition size depends on
the time range (1,440 rows a day) rather than the number of samples.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    lead,
    lit,
    negative,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    unix_seconds,
)
from pyspark.sql.types import StructField, StructType

from millrace.analysis.metrics import period, stream_periods, stream_samples
from millrace.functions.clock import floor_div, plus_seconds
from millrace.functions.series import (
    dim,
    is_job_total,
    is_measured,
    is_stream_total,
    statistic,
)
from millrace.limits import LAG_LIMIT_MS, PERIOD_S
from millrace.operators.quantiles import median, value_counts, with_ranks
from millrace.operators.spread import salted_join
from millrace.schema import DOUBLE
from millrace.session import truncate_lineage

STREAM_HEALTH_METRICS = {
    "incoming_records": "sum",
    "read_records": "sum",
    "read_lag_ms": "max",
}
JOB_HEALTH_METRICS = {"cpu_all": "avg", "heap_all": "avg", "storage_write_bytes": "sum"}
LATENCY_METRICS = ("read_latency_ms", "put_latency_ms")


def job_stream_health(samples: DataFrame, deployments: DataFrame) -> DataFrame:
    """Return each deployment's traffic, lag and resource usage for every minute in which its stream or job reports."""
    is_stream_metric = is_stream_total() & col("metric").isin(*STREAM_HEALTH_METRICS)
    is_job_metric = is_job_total() & col("metric").isin(*JOB_HEALTH_METRICS)
    health_metrics = STREAM_HEALTH_METRICS | JOB_HEALTH_METRICS
    per_minute = (
        samples.filter(is_measured() & (is_stream_metric | is_job_metric))
        .groupBy("namespace", dim("name").alias("name"), period())
        .agg(*(statistic(stat, metric) for metric, stat in health_metrics.items()))
    )
    names = create_map(lit("stream"), "stream_name", lit("job"), "job_name")
    deployment_lookup = deployments.select(
        "stream_name", "job_name", explode(names).alias("namespace", "name")
    )
    return (
        per_minute.join(deployment_lookup, ["namespace", "name"])
        .groupBy("stream_name", "period_start", "job_name")
        .agg(*(F.max(metric).alias(metric) for metric in health_metrics))
        .withColumn(
            "bytes_per_record", try_divide("storage_write_bytes", "read_records")
        )
    )


def consumer_backlog(samples: DataFrame) -> DataFrame:
    """Return the number of unread records in each stream at the end of every minute.

    The backlog is clamped at zero. A cumulative sum minus its running minimum is mathematically equivalent, but after
    one very large read surplus it would lose later arrivals to floating-point rounding, so minutes are processed
    sequentially.
    """

    def with_backlog(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_stream, unread = None, 0.0
        for batch in batches:
            backlog = []
            for stream, incoming, read in zip(
                *(column.to_pylist() for column in batch.drop_columns("period_start"))
            ):
                prev_stream, unread = stream, max(
                    (unread if stream == prev_stream else 0.0) + (incoming - read), 0.0
                )
                backlog.append(unread)
            yield batch.append_column("backlog", pa.array(backlog, pa.float64()))

    traffic = stream_periods(
        samples, incoming_records="sum", read_records="sum"
    ).fillna(0.0)
    sorted_traffic = traffic.repartition("stream_name").sortWithinPartitions(
        "stream_name", "period_start"
    )
    return sorted_traffic.mapInArrow(
        with_backlog, StructType([*traffic.schema, StructField("backlog", DOUBLE)])
    )


def lag_breach_episodes(
    samples: DataFrame, lag_limit_ms: float = LAG_LIMIT_MS
) -> DataFrame:
    """Return one row per episode of consecutive minutes in which a stream's lag exceeded the limit.

    ``recovered`` is false if the episode ends only because the next minute has no samples.
    """
    minute_peaks = (
        stream_samples(samples, "read_lag_ms")
        .groupBy("stream_name", period())
        .agg(F.min(struct(negative("value").alias("negated"), "ts")).alias("peak"))
    )
    window = Window.partitionBy("stream_name").orderBy("period_start")
    minute_end = plus_seconds("period_start", PERIOD_S)
    with_next_flag = minute_peaks.withColumn(
        "followed", lead("period_start").over(window).eqNullSafe(minute_end)
    )
    breaches = with_next_flag.filter(-col("peak.negated") > lag_limit_ms)
    episodes = breaches.withColumn(
        "run", unix_seconds("period_start") - row_number().over(window) * PERIOD_S
    )
    return (
        episodes.groupBy("stream_name", "run")
        .agg(
            F.min("period_start").alias("start_ts"),
            F.max(minute_end).alias("end_ts"),
            count("*").alias("minutes"),
            (-F.min("peak")["negated"]).alias("peak_lag_ms"),
            F.min("peak")["ts"].alias("peak_ts"),
            bool_and("followed").alias("recovered"),
        )
        .drop("run")
    )


def metric_gaps(samples: DataFrame) -> DataFrame:
    """Find consecutive minutes in which a job reported no metrics, excluding leading and trailing gaps."""
    reports = samples.filter(col("namespace") == "job").select(
        dim("name").alias("job_name"), period()
    )
    reported_minutes = reports.filter(isnotnull("job_name")).distinct()
    gaps = reported_minutes.select(
        "job_name",
        plus_seconds("period_start", PERIOD_S).alias("gap_start"),
        lead("period_start")
        .over(Window.partitionBy("job_name").orderBy("period_start"))
        .alias("gap_end"),
    )
    gap_minutes = floor_div(
        unix_seconds("gap_end") - unix_seconds("gap_start"), PERIOD_S
    )
    return gaps.withColumn("minutes", gap_minutes).filter(col("minutes") > 0)


def latency_percentiles(samples: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p95 and p99 of each stream's latencies and lag using mergeable sketches.

    Each estimate is an actual sample value with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (
        stream_samples(samples, *LATENCY_METRICS, "read_lag_ms")
        .groupBy("stream_name", "metric")
        .agg(
            count("*").alias("samples"),
            F.max("value").alias("max_value"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(("p50", "p95", "p99"))
            ),
        )
    )


def latency_anomalies(samples: DataFrame, mad_threshold: float = 10.0) -> DataFrame:
    """Return latency samples more than ``mad_threshold`` median absolute deviations (MAD) above their stream's median.

    Unlike the mean and standard deviation, the median and MAD are robust to the spikes being detected.
    """
    keys = ["stream_name", "metric"]
    latencies = stream_samples(samples, *LATENCY_METRICS).select(*keys, "ts", "value")
    counts = truncate_lineage(value_counts(latencies, keys, col("value")))
    baselines = with_ranks(counts, keys).groupBy(*keys).agg(median().alias("baseline"))

    residual = col("value") - col("baseline")
    deviations = salted_join(counts, baselines, keys, by=["value"]).withColumn(
        "value", F.abs(residual)
    )
    mad_stats = (
        with_ranks(deviations, keys)
        .groupBy(*keys, "baseline")
        .agg(median().alias("spread"))
    )

    with_stats = salted_join(
        latencies, mad_stats.filter(col("spread") > 0), keys, by=["ts", "value"]
    )
    return with_stats.filter(residual > mad_threshold * col("spread")).withColumn(
        "score", residual / col("spread")
    )
