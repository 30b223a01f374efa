"""Exact quantiles per group, without loading a group into one task as Spark's ``percentile`` and ``median`` do."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, log1p, signum, when

from millrace.operators.running import AggregateSpec, with_running

# Log-scale blocks: values more than about 0.1% apart are sorted by different tasks, regardless of magnitude.
BLOCKS_PER_LOG_UNIT = 1024


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count rows as ``weight`` per group and distinct non-null ``value``, pre-aggregating before the shuffle."""
    values_df = df.select(*keys, value.alias("value")).filter(isnotnull("value"))
    return values_df.groupBy(*keys, "value").agg(count("*").alias("weight"))


def with_ranks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``below``, the cumulative weight of smaller values in the group, and ``total``, the group's total weight.

    To compute quantiles, group the result by ``keys`` and aggregate with :func:`percentile` or :func:`median`.
    """
    block = floor(
        signum("value")
        * log1p(F.abs(col("value").cast("double")))
        * BLOCKS_PER_LOG_UNIT
    )
    weight = AggregateSpec(F.sum, col("weight"))
    ranked_df = with_running(
        counts,
        keys,
        ["value"],
        block,
        preceding={"below": weight},
        overall={"total": weight},
    )
    return ranked_df.fillna(0, "below")


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile: the smallest value whose cumulative weight reaches ``percent`` per cent."""
    reaches_rank = (col("below") + col("weight")) * 100 >= col("total") * percent
    return F.min(when(reaches_rank, col("value")))


def median() -> Column:
    """Return the median, averaging the two middle values when the count is even."""
    upper_median = F.max(when(col("below") * 2 <= col("total"), col("value")))
    return percentile(50) / 2 + upper_median / 2
