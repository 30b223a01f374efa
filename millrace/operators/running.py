"""Running aggregates over groups that are too large for one task.

``Window.partitionBy(keys)`` sorts an entire group in one task. This module instead range-partitions each group into
blocks. Each block is aggregated to one row, a window over those few rows computes the prefix aggregate for each block,
and the result is prepended to the block as a seed row. The window over the full data then spans only a single block.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lit, pmod

NUM_SALT_BUCKETS = 1024


class AggregateSpec(NamedTuple):
    """An aggregate that can merge its own partial results (``F.sum``, ``F.max`` or ``F.min``), and its input column."""

    aggregate: Callable[[str], Column]
    value: Column


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    preceding: Mapping[str, AggregateSpec],
    overall: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Add aggregates over a group's ``preceding`` rows (null for the first row) and the entire group (``overall``).

    ``block`` must be non-decreasing in ``order_by``, such as the hour of a timestamp or the high bits of a counter.
    """
    specs = {**preceding, **(overall or {})}
    inputs = {name: spec.value for name, spec in specs.items()}
    rows_df = df.withColumns({"_block": block, "_seed": lit(False), **inputs})
    blocks = rows_df.groupBy(*keys, "_block").agg(
        *(spec.aggregate(name).alias(name) for name, spec in specs.items())
    )

    block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_columns = {
        name: spec.aggregate(name).over(
            preceding_blocks if name in preceding else all_blocks
        )
        for name, spec in specs.items()
    }
    seeds_df = blocks.withColumns({"_seed": lit(True), **seed_columns})

    row_window = Window.partitionBy(*keys, "_block").orderBy(desc("_seed"), *order_by)
    preceding_rows = row_window.rowsBetween(Window.unboundedPreceding, -1)
    result_columns = {
        name: (spec.aggregate if name in preceding else first)(name).over(
            preceding_rows
        )
        for name, spec in specs.items()
    }
    seeded_df = rows_df.unionByName(seeds_df, allowMissingColumns=True)
    return (
        seeded_df.withColumns(result_columns)
        .filter(~col("_seed"))
        .drop("_block", "_seed")
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], by: str, **specs: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates to each row, salting by the hash of ``by`` to distribute each group across tasks."""
    return with_running(
        df,
        keys,
        [],
        pmod(F.hash(by), lit(NUM_SALT_BUCKETS)),
        preceding={},
        overall=specs,
    )
