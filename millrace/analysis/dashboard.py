"""Compute all health dashboard series from their definition table in a single pass over the samples."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from millrace.analysis.metrics import period
from millrace.functions.series import (
    ALL_RUNS,
    STATISTICS,
    dim,
    has_dims,
    is_measured,
    percent,
)
from millrace.limits import PERIOD_S
from millrace.session import SMALL_SPLIT_CONF, session_settings
from millrace.sinks.tables import Table

MAX_BROADCAST_SERIES = 10_000


def dashboard_lines(
    samples: DataFrame,
    series: DataFrame,
    job_names: Collection[str] | None = None,
    stream_names: Collection[str] | None = None,
    period_s: int = PERIOD_S,
) -> DataFrame:
    """Return one data point per series, job or stream, and period, optionally filtered by job and stream name.

    ``value`` is the series' statistic or, if the series has a divisor, a ratio of sums as a percentage. ``breach``
    flags values above the series' per-period limit, or above its threshold if it has no limit.
    """
    filtered = samples.filter(
        is_measured()
        & _matches_name_filter("job", job_names)
        & _matches_name_filter("stream", stream_names)
    )
    has_typed_dims = has_dims({"run_id": ALL_RUNS, "type": col("metric_type")})
    maybe_broadcast = (
        broadcast
        if series.select("series_id").offset(MAX_BROADCAST_SERIES).isEmpty()
        else lambda df: df
    )
    selected = filtered.join(
        maybe_broadcast(_explode_input_metrics(series)), ["namespace", "metric"]
    ).filter(when(isnull("metric_type"), has_dims({})).otherwise(has_typed_dims))

    metric_value, divisor_value = (
        when(col(role), col("value")) for role in ("is_own", "is_divisor")
    )
    statistics = (
        aggregate(metric_value).alias(stat) for stat, aggregate in STATISTICS.items()
    )
    grouped = selected.groupBy("series_id", dim("name").alias("name"), period(period_s))
    aggregated = grouped.agg(*statistics, F.sum(divisor_value).alias("divisor"))

    value = when(isnotnull("divisor_metric"), percent("sum", "divisor"))
    for stat in STATISTICS:
        value = value.when(col("stat") == stat, col(stat))
    points = aggregated.join(maybe_broadcast(series), "series_id").withColumn(
        "value", value
    )

    limit = col("limit_per_s") * period_s
    is_breach = col("value") > coalesce(limit.cast("double"), "threshold")
    return points.select(
        "series_id",
        "name",
        "period_start",
        "widget",
        "value",
        limit.alias("period_limit"),
        is_breach.alias("breach"),
    )


def publish_dashboard(
    samples: DataFrame,
    series: DataFrame,
    output: str,
    job_names: Collection[str] | None = None,
    stream_names: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite the table at ``output`` with the data points for all widgets and return it."""
    table = Table(samples.sparkSession, output)
    with session_settings(samples.sparkSession, SMALL_SPLIT_CONF):
        table.replace(dashboard_lines(samples, series, job_names, stream_names))
    return table.read()


def _explode_input_metrics(series: DataFrame) -> DataFrame:
    """Return one row per series and input ``metric``, flagged as the primary metric, the divisor or both."""
    metrics = array_distinct(array_compact(array("own_metric", "divisor_metric")))
    inputs = series.withColumnRenamed("metric", "own_metric").withColumn(
        "metric", explode(metrics)
    )
    role_flags = (
        "metric = own_metric AS is_own",
        "metric = divisor_metric AS is_divisor",
    )
    return inputs.selectExpr(
        "series_id", "namespace", "metric", "metric_type", *role_flags
    )


def _matches_name_filter(namespace: str, names: Collection[str] | None) -> Column:
    return (
        lit(True)
        if names is None
        else (col("namespace") != namespace) | dim("name").isin(list(names))
    )
