"""Building blocks for health charts: select series, aggregate them per period and compare them with limits.

Each function handles all jobs and streams at once, using a pushed-down filter and a single aggregation. The grouping
key includes the period, so a hot series is partially aggregated before the shuffle and distributed across partitions.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, map_from_arrays

from millrace.functions.clock import period_start
from millrace.functions.series import (
    dim,
    dims_text,
    has_dims,
    is_job_total,
    is_measured,
    is_stream_total,
    percent,
    statistic,
)
from millrace.limits import PERIOD_S, RESOURCE_LINE, SHARD_LIMITS_PER_S
from millrace.operators.spread import spread


class SeriesSelector(NamedTuple):
    """Selects the series of one metric whose dimensions, apart from the name, match ``dims`` exactly."""

    namespace: str
    metric: str
    dims: Mapping[str, str]

    def matches(self) -> Column:
        return (
            (col("namespace") == self.namespace)
            & (col("metric") == self.metric)
            & has_dims(self.dims)
        )


def select_series(samples: DataFrame, selectors: Iterable[SeriesSelector]) -> DataFrame:
    """Return the raw samples that match any selector, including those with missing values."""
    matched = samples.filter(
        reduce(or_, (selector.matches() for selector in selectors), lit(False))
    )
    return matched.select(
        "namespace", "metric", dim("name").alias("name"), "ts", "value"
    )


def stream_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return measured stream-level samples with a ``stream_name`` column, filtered to ``metrics`` if given."""
    return (
        _filter_metrics(samples, metrics)
        .filter(is_stream_total())
        .withColumn("stream_name", dim("name"))
    )


def job_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return measured job-level samples with a ``job_name`` column, filtered to ``metrics`` if given."""
    return (
        _filter_metrics(samples, metrics)
        .filter(is_job_total())
        .withColumn("job_name", dim("name"))
    )


def stream_periods(
    samples: DataFrame, period_s: int = PERIOD_S, /, **stats: str
) -> DataFrame:
    """Aggregate by stream and period, with one column for each ``metric="sum"``, ``"avg"`` or ``"max"``."""
    return _aggregate_by_period(
        stream_samples(samples, *stats), "stream_name", period_s, stats
    )


def job_periods(
    samples: DataFrame, period_s: int = PERIOD_S, /, **stats: str
) -> DataFrame:
    """Aggregate by job and period, with one column for each ``metric="sum"``, ``"avg"`` or ``"max"``."""
    return _aggregate_by_period(
        job_samples(samples, *stats), "job_name", period_s, stats
    )


def rollup(samples: DataFrame, period_s: int = PERIOD_S) -> DataFrame:
    """Return the count, sum, mean and maximum of each series for every period with a measured value."""
    measured = samples.filter(is_measured()).select(
        "namespace", "metric", "dims", period(period_s), "value"
    )
    series_keys = ("namespace", "metric", dims_text().alias("dims_text"))
    # Partitioning the input by a subset of the grouping key avoids a second shuffle.
    return (
        spread(measured, "metric", "period_start")
        .groupBy(*series_keys, "period_start")
        .agg(
            count("*").alias("samples"),
            F.sum("value").alias("sum_value"),
            avg("value").alias("avg_value"),
            F.max("value").alias("max_value"),
        )
    )


def stream_ratio(
    samples: DataFrame,
    numerator: str,
    denominator: str,
    output_col: str,
    period_s: int = PERIOD_S,
) -> DataFrame:
    """Sum two stream metrics per period and add their ratio, as a percentage, in ``output_col``."""
    return stream_periods(
        samples, period_s, **{numerator: "sum", denominator: "sum"}
    ).withColumn(output_col, percent(numerator, denominator))


def compare_to_shard_limit(
    samples: DataFrame, metric: str, shards: int = 1, period_s: int = PERIOD_S
) -> DataFrame:
    """Sum a stream metric per period and compare it with the throughput limit of ``shards`` shards."""
    limit = lit(shards * SHARD_LIMITS_PER_S[metric] * period_s).cast("bigint")
    totals = stream_periods(samples, period_s, **{metric: "sum"})
    return totals.withColumns(
        {"period_limit": limit, "over_limit": col(metric) > limit}
    )


def with_breaches(periods: DataFrame, line: float, **flags: str) -> DataFrame:
    """Add a boolean column for each ``flag="column"``, true where that column is strictly above threshold ``line``."""
    return periods.withColumns(
        {flag: col(column) > line for flag, column in flags.items()}
    )


def capacity(
    samples: DataFrame, deployments: DataFrame, period_s: int = PERIOD_S
) -> DataFrame:
    """Compare each stream's traffic per period with its shard limits. Unknown streams default to one shard."""
    totals = (
        stream_samples(samples, *SHARD_LIMITS_PER_S)
        .groupBy("stream_name", "metric", period(period_s))
        .agg(F.sum("value").alias("total"))
    )
    shard_limits = map_from_arrays(
        lit(list(SHARD_LIMITS_PER_S)), lit(list(SHARD_LIMITS_PER_S.values()))
    )
    limit = col("shards").cast("bigint") * shard_limits[col("metric")] * period_s
    with_shards = totals.join(
        deployments.select("stream_name", "shards"), "stream_name", "left"
    ).fillna(1, "shards")
    return with_shards.withColumns(
        {
            "period_limit": limit,
            "used_pct": percent("total", limit),
            "over_limit": col("total") > limit,
        }
    )


def resource_breaches(
    samples: DataFrame, line: float = RESOURCE_LINE, period_s: int = PERIOD_S
) -> DataFrame:
    """Average each job's heap and CPU series per period, including per-executor ones, and flag means above ``line``."""
    resources = job_samples(samples).filter(
        col("metric").startswith("heap_") | col("metric").startswith("cpu_")
    )
    means = resources.groupBy("job_name", "metric", period(period_s)).agg(
        avg("value").alias("avg_value")
    )
    return with_breaches(means, line, breach="avg_value")


def period(seconds: int = PERIOD_S) -> Column:
    """Truncate a sample's timestamp to its ``period_start``."""
    return period_start("ts", seconds).alias("period_start")


def _filter_metrics(samples: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    return samples.filter(
        is_measured() & col("metric").isin(*metrics) if metrics else is_measured()
    )


def _aggregate_by_period(
    samples: DataFrame, key_col: str, period_s: int, stats: Mapping[str, str]
) -> DataFrame:
    return samples.groupBy(key_col, period(period_s)).agg(
        *(statistic(stat, metric) for metric, stat in stats.items())
    )
