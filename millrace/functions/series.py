"""Column expressions for filtering metric samples by series and aggregating individual metrics.

A series is identified by a namespace, a metric and an exact set of dimensions. The same metric is also reported per
run and per shard, so a filter that ignored extra dimensions would double count.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    lit,
    map_entries,
    size,
    sort_array,
    transform,
    try_divide,
    try_element_at,
    try_multiply,
    when,
)

ALL_RUNS = "ALL"

# Job metrics that are reported with the type 'count'. All others have the type 'gauge'.
COUNTED_JOB_METRICS = ("stages_completed",)

STATISTICS = {"sum": F.sum, "avg": avg, "max": F.max}


def dim(key: str) -> Column:
    return try_element_at("dims", lit(key))


def is_measured() -> Column:
    """Return whether the sample has a finite value. Spark orders NaN above infinity, so NaN is excluded too."""
    return F.abs("value") < float("inf")


def has_dims(expected_dims: Mapping[str, str]) -> Column:
    """Return whether the dimensions are exactly ``expected_dims`` plus a non-null ``name``."""
    matches = (size("dims") == len(expected_dims) + 1) & dim("name").isNotNull()
    for key, value in expected_dims.items():
        matches &= dim(key) == value
    return matches


def is_stream_total() -> Column:
    """Return whether the sample is stream-level rather than shard-level."""
    return (col("namespace") == "stream") & has_dims({})


def is_job_total() -> Column:
    """Return whether the sample covers all runs of a job and has the expected type for its metric."""
    expected_type = when(col("metric").isin(*COUNTED_JOB_METRICS), "count").otherwise(
        "gauge"
    )
    return (col("namespace") == "job") & has_dims(
        {"run_id": ALL_RUNS, "type": expected_type}
    )


def dims_text() -> Column:
    """Serialize the dimensions as ``key=value`` pairs sorted by key, since a map cannot be used as a grouping key."""
    pairs = transform(
        sort_array(map_entries("dims")),
        lambda pair: concat_ws("=", pair.key, pair.value),
    )
    return array_join(pairs, ",")


def value_of(metric: str) -> Column:
    """Return the sample's value if it belongs to ``metric``, otherwise null so that aggregates ignore it."""
    return when(col("metric") == metric, col("value"))


def statistic(stat: str, metric: str) -> Column:
    """Compute a metric's 'sum', 'avg' or 'max', aliased to its name. Several can share one aggregation without a join."""
    return STATISTICS[stat](value_of(metric)).alias(metric)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if either is null or ``denominator`` is zero."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)
