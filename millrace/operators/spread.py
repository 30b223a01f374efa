"""Repartitioning and salting helpers for low parallelism, oversized partitions and key skew."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)

# Each task writes its own files, so cap the fan-out to avoid many small files from a small batch on a large cluster.
MAX_TASKS_PER_SPLIT = 8

# A task's output is cached as a single block, which can be several times the size of its input payloads.
MAX_PAYLOAD_BYTES_PER_TASK = 128 * 2**20


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Repartition an input with too few splits to increase parallelism before expensive per-row work.

    Large inputs already have enough splits and are not shuffled. Rows are hash-partitioned on ``by``, so partitioning
    is deterministic across task retries.
    """
    return _increase_parallelism(
        df, 0 if df.isStreaming else df.rdd.getNumPartitions(), by
    )


def payload_bytes() -> Column:
    return F.sum(octet_length("payload")).alias("bytes")


def measure_split_sizes(
    records: DataFrame, splits: Sequence[Row] | None = None
) -> list[int]:
    """Return the payload size in bytes of each non-empty split of raw records.

    Sizes are measured because a split's stored size is a poor estimate: text can be highly compressed, and a row group
    or broker partition is never split. Pass ``splits`` to reuse per-split :func:`payload_bytes` totals from an earlier
    scan.
    """
    if splits is None:
        splits = records.groupBy(spark_partition_id()).agg(payload_bytes()).collect()
    return [split.bytes or 0 for split in splits]


def has_low_parallelism(spark: SparkSession, splits: int) -> bool:
    """Return whether this split count leaves at least half the cores idle and would trigger a repartition."""
    return 0 < 2 * splits <= spark.sparkContext.defaultParallelism


def has_oversized_split(sizes: Sequence[int]) -> bool:
    """Return whether any size from :func:`measure_split_sizes` exceeds the per-task cache limit."""
    return max(sizes, default=0) > MAX_PAYLOAD_BYTES_PER_TASK


def repartition_by_nonempty_splits(
    records: DataFrame, sizes: Sequence[int] | None = None
) -> DataFrame:
    """Repartition a batch of raw records like :func:`spread`, ignoring empty splits caused by large row groups.

    Pass ``sizes`` to reuse the result of :func:`measure_split_sizes`.
    """
    return _increase_parallelism(
        records,
        len(measure_split_sizes(records) if sizes is None else sizes),
        ["seq_no"],
    )


def repartition_by_payload_size(
    records: DataFrame, sizes: Sequence[int] | None = None
) -> DataFrame:
    """Repartition like :func:`repartition_by_nonempty_splits`, adding partitions if a split is too large to cache.

    In that case partitions target half the size limit, which leaves headroom for hash skew.
    """
    sizes = measure_split_sizes(records) if sizes is None else sizes
    if not has_oversized_split(sizes):
        return repartition_by_nonempty_splits(records, sizes)
    num_partitions = ceil(2 * sum(sizes) / MAX_PAYLOAD_BYTES_PER_TASK)
    return records.repartition(
        max(num_partitions, records.sparkSession.sparkContext.defaultParallelism),
        "seq_no",
    )


def salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    join_keys: Sequence[str],
    by: Sequence[str],
    num_salts: int = 32,
) -> DataFrame:
    """Inner-join ``df`` to one row per group, salting each group into ``num_salts`` buckets by the hash of ``by``."""
    salted_df = df.withColumn("_salt", pmod(F.hash(*by), lit(num_salts)))
    replicated_df = groups_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"]).drop("_salt")


def _increase_parallelism(df: DataFrame, splits: int, by: Sequence[str]) -> DataFrame:
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, splits * MAX_TASKS_PER_SPLIT
    )
    return (
        df.repartition(num_partitions, *by) if num_partitions >= 2 * splits > 0 else df
    )
