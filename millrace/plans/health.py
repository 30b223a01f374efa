"""Job and stream health queries that go beyond a single dashboard widget."""

from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from millrace.analysis import dashboard, health, metrics, models
from millrace.functions.series import ALL_RUNS
from millrace.session import work_folder
from millrace.sources.tables import read_table

KEY_SERIES = (
    metrics.SeriesSelector("job", "heap_all", {"run_id": ALL_RUNS, "type": "gauge"}),
    metrics.SeriesSelector(
        "job", "stages_completed", {"run_id": ALL_RUNS, "type": "count"}
    ),
    metrics.SeriesSelector("stream", "read_lag_ms", {}),
)
TRAIN_UNTIL = datetime(2024, 3, 1, tzinfo=timezone.utc)


def health_dashboard(
    spark: SparkSession,
    data_dir: str,
    job_names: Collection[str] | None = None,
    stream_names: Collection[str] | None = None,
) -> DataFrame:
    """Write all series defined in ``dashboard_series`` to a single table and return it.

    A front end only needs this table, and adding a series only requires a new definition. All jobs and streams are
    included unless filtered by ``job_names`` or ``stream_names``.
    """
    series_df = read_table(spark, data_dir, "dashboard_series")
    output_dir = work_folder(spark, "dashboard")
    return dashboard.publish_dashboard(
        _samples(spark, data_dir), series_df, output_dir, job_names, stream_names
    )


def metric_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw samples of heap usage and completed stages per job, and of lag per stream.

    Use these to drill down into a suspicious data point on a chart.
    """
    return metrics.select_series(_samples(spark, data_dir), KEY_SERIES)


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum, mean and maximum per series and minute.

    The rollup is small enough to retain after the raw samples have expired.
    """
    return metrics.rollup(_samples(spark, data_dir))


def metric_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records read as a percentage of incoming records, per stream and minute.

    The backlog grows below 100% and shrinks above it.
    """
    return metrics.stream_ratio(
        _samples(spark, data_dir), "read_records", "incoming_records", "read_pct"
    )


def metric_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capacity utilization per stream and minute.

    Limits scale with each stream's shard count, whereas the dashboard widgets assume a single shard.
    """
    return metrics.capacity(
        _samples(spark, data_dir), read_table(spark, data_dir, "deployments")
    )


def metric_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each heap and CPU series per job and minute, flagging values above 50%.

    This exposes a single overloaded executor even when the average across executors looks normal.
    """
    return metrics.resource_breaches(_samples(spark, data_dir))


def job_stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stream and job health metrics, with one row per deployment and minute.

    This shows whether rising lag was caused by higher input volume or by a slower job.
    """
    return health.job_stream_health(
        _samples(spark, data_dir), read_table(spark, data_dir, "deployments")
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of incoming records minus records read, per stream and minute.

    This measures consumer lag in records rather than time.
    """
    return health.consumer_backlog(_samples(spark, data_dir))


def lag_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lag breach episode, with its duration, peak lag and whether recovery was observed."""
    return health.lag_breach_episodes(_samples(spark, data_dir))


def metric_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per gap in a job's metrics.

    A crashed job stops emitting metrics, so threshold checks cannot detect it.
    """
    return health.metric_gaps(_samples(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p95 and p99 latency and lag per stream, since the mean hides tail latency."""
    return health.latency_percentiles(_samples(spark, data_dir))


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency spikes, scored against each stream's median and median absolute deviation."""
    return health.latency_anomalies(_samples(spark, data_dir))


def predict_lag_breach(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict the probability of a lag breach within three minutes, per stream and minute.

    The model is trained on earlier data. Three minutes is enough lead time to add workers or delay a load step.
    """
    return models.predict_lag_breach(_samples(spark, data_dir), train_until)


def cluster_load_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each job's per-minute CPU and heap usage into four load regimes.

    Time spent in the lowest and highest regimes shows whether a job is over- or under-provisioned.
    """
    return models.load_regimes(_samples(spark, data_dir))


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
