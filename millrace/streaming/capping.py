"""Split a backlog into batches with a bounded number of records per shard.

File sources can only limit files or bytes, and one file may hold any number of records from one shard.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    width_bucket,
)

from millrace.functions.clock import floor_div
from millrace.operators.spread import (
    has_low_parallelism,
    has_oversized_split,
    payload_bytes,
    measure_split_sizes,
)
from millrace.session import read_with_settings, session_settings
from millrace.storage import Folder

BatchHandler = Callable[[DataFrame, int], None]
SizedBatchHandler = Callable[[DataFrame, int, list[int]], None]

# Number of equal-width blocks in the histogram of a shard's sequence numbers, however sparse they are.
BLOCKS_PER_SHARD = 4096

# Concurrent writers let a task keep one file open per part, which avoids sorting its payloads by part.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Row groups are not splittable, so small ones let all cores read a spooled batch without a shuffle.
SPOOL_OPTIONS = {"compression": "zstd", "parquet.block.size": str(2**20)}


class _BatchStats(NamedTuple):
    """Micro-batch statistics: the shards over the cap, and the record and byte counts of each input split."""

    busy: DataFrame | None = None
    splits: list[Row] | None = None


def with_part_index(
    records: DataFrame, cap: int, shards_over_cap: DataFrame | None = None
) -> DataFrame:
    """Add ``part``: 0 for each shard's first ``cap`` records in ``seq_no`` order, 1 for the next, and so on.

    Part boundaries are computed eagerly from the keys alone, then broadcast to avoid a shuffle. Only records that share
    a sequence number spanning a boundary are shuffled, to break the tie on their other columns.
    Pass ``shards_over_cap`` if it has already been computed.
    """
    boundaries = _find_part_boundaries(
        records,
        cap,
        (
            _find_shards_over_cap(records, cap)
            if shards_over_cap is None
            else shards_over_cap
        ),
    )
    boundaries_arrow = boundaries.toArrow()
    ranges = broadcast(
        records.sparkSession.createDataFrame(boundaries_arrow, boundaries.schema)
    )

    seq_no = col("seq_no")
    first_seq_no = col("_first")
    in_range = (first_seq_no.isNull() | (seq_no >= first_seq_no)) & coalesce(
        seq_no < col("_next"), lit(True)
    )
    joined = records.join(
        ranges, col("shard").eqNullSafe(col("_shard")) & in_range, "left"
    )

    def assign_part(df: DataFrame, tie_rank: Column) -> DataFrame:
        rank = coalesce(col("_before") + tie_rank - 1, lit(0))
        return df.select(*records.columns, floor_div(rank, cap).alias("part"))

    if not any(boundaries_arrow["_divided"].to_pylist()):
        return assign_part(joined, col("_copies"))
    spans_boundary = col("_divided").eqNullSafe(True) & seq_no.eqNullSafe(first_seq_no)
    row_number = F.row_number().over(
        Window.partitionBy("shard", "seq_no").orderBy(*records.columns)
    )
    return assign_part(joined.filter(~spans_boundary), col("_copies")).union(
        assign_part(joined.filter(spans_boundary), row_number)
    )


def _shard_stats_columns() -> list[Column]:
    return [
        count("*").alias("total"),
        F.min("seq_no").alias("low"),
        F.max("seq_no").alias("high"),
    ]


def _find_shards_over_cap(records: DataFrame, cap: int) -> DataFrame:
    return (
        records.groupBy(col("shard").alias("_shard"))
        .agg(*_shard_stats_columns())
        .filter(col("total") > cap)
    )


def _compute_batch_stats(
    records: DataFrame, cap: int, with_splits: bool
) -> _BatchStats:
    """Compute per-shard and, optionally, per-split statistics in a single scan."""
    if not with_splits:
        return _BatchStats(_materialize_totals(_find_shards_over_cap(records, cap)))
    keyed = records.withColumns(
        {"_shard": col("shard"), "_split": spark_partition_id()}
    )
    aggregated = keyed.groupingSets([["_shard"], ["_split"]], "_shard", "_split").agg(
        *_shard_stats_columns(), payload_bytes()
    )
    is_split = isnotnull("_split")
    totals = _materialize_totals(aggregated.filter(is_split | (col("total") > cap)))
    return _BatchStats(totals.filter(~is_split), totals.filter(is_split).collect())


def _materialize_totals(totals: DataFrame) -> DataFrame:
    """Materialize a small aggregate so that reusing it does not rescan the source."""
    return totals.sparkSession.createDataFrame(totals.toArrow(), totals.schema)


def _estimate_first_part_splits(
    records: DataFrame, cap: int, stats: _BatchStats
) -> list[Row] | None:
    """Return the backlog's split stats as an upper bound for its first part, or None if it may need repartitioning."""
    if stats.splits is None or has_oversized_split(
        measure_split_sizes(records, stats.splits)
    ):
        return None
    counts = [split.total for split in stats.splits]
    spooled_count = sum(shard.total - cap for shard in stats.busy.collect())
    min_splits = ceil((sum(counts) - spooled_count) / max(counts))
    return (
        None if has_low_parallelism(records.sparkSession, min_splits) else stats.splits
    )


def _find_part_boundaries(
    records: DataFrame, cap: int, shards_over_cap: DataFrame
) -> DataFrame:
    """Find each part's starting sequence number for shards over the cap: about one row per ``cap`` records.

    ``_first`` is that number, ``_before`` counts the preceding records and ``_copies`` counts those that share it.
    ``_divided`` is true if they span multiple parts. ``_next`` is the shard's next boundary.

    Records are first counted per block of sequence numbers, so only the few blocks containing a boundary are ranked.
    """
    keys = records.select("shard", "seq_no").join(
        broadcast(shards_over_cap), col("shard").eqNullSafe(col("_shard"))
    )
    block = width_bucket("seq_no", "low", "high", BLOCKS_PER_SHARD).alias("block")
    bucketed_keys = keys.select(
        struct("_shard", block).alias("place"), col("seq_no").alias("_first")
    )

    preceding_count = col("_before")
    group_size = col("_copies")
    count_expr = count("*").alias("_copies")

    def filter_boundary_groups(
        groups: DataFrame, offset: Column, window: WindowSpec
    ) -> DataFrame:
        ranked = groups.withColumn(
            "_before", offset + F.sum(group_size).over(window) - group_size
        )
        return ranked.filter(pmod(-preceding_count, lit(cap)) < group_size)

    shard_window = Window.partitionBy("place._shard").orderBy("place.block")
    blocks = filter_boundary_groups(
        bucketed_keys.groupBy("place").agg(count_expr), lit(0), shard_window
    ).drop("_copies")
    candidates = (
        bucketed_keys.join(broadcast(blocks), "place")
        .groupBy("place", "_before", "_first")
        .agg(count_expr)
    )
    boundaries = filter_boundary_groups(
        candidates, preceding_count, Window.partitionBy("place").orderBy("_first")
    )
    boundaries = boundaries.select(
        "place._shard", "_first", group_size, preceding_count
    )
    next_boundary = lead("_first").over(
        Window.partitionBy("_shard").orderBy(preceding_count)
    )
    return boundaries.withColumns(
        {"_next": next_boundary, "_divided": preceding_count % cap + group_size > cap}
    )


class ShardBatchLimiter:
    """Passes micro-batches to ``handler``, splitting those in which a shard has more than ``cap`` records.

    Each micro-batch's plan (its parts and their batch IDs) is checkpointed before any part is processed. A replay
    reuses the plan, so each batch ID maps to the same rows even after a restart with a different cap, and resumes
    from the first unfinished batch.

    With ``sized``, the handler also gets each batch's input split sizes, measured in the scan that counts the shards.
    """

    def __init__(
        self,
        checkpoint: Folder,
        cap: int | None,
        handler: BatchHandler | SizedBatchHandler,
        sized: bool = False,
    ):
        self._checkpoint = checkpoint
        self._cap = cap
        self._handle = handler
        self._sized = sized

    def __call__(self, records: DataFrame, micro_batch_id: int) -> None:
        saved_plan = self._checkpoint.read_note(f"cuts/{micro_batch_id}")
        stats = (
            _compute_batch_stats(records, self._cap, self._sized)
            if self._cap and not saved_plan
            else _BatchStats()
        )
        plan = saved_plan or self._note_cut(stats, micro_batch_id)
        if plan["parts"] == 1:
            self._pass_on(records, plan["first_id"], stats.splits)
        else:
            self._handle_parts(records, stats, **plan)
        self._checkpoint.discard(f"cuts/{micro_batch_id - 2}")

    def _pass_on(
        self, batch: DataFrame, batch_id: int, splits: list[Row] | None
    ) -> None:
        if self._sized:
            self._handle(batch, batch_id, measure_split_sizes(batch, splits))
        else:
            self._handle(batch, batch_id)

    def _note_cut(self, stats: _BatchStats, micro_batch_id: int) -> dict:
        previous_plan = self._checkpoint.read_note(f"cuts/{micro_batch_id - 1}")
        plan = {
            "first_id": (
                previous_plan["first_id"] + previous_plan["parts"]
                if previous_plan
                else 0
            ),
            "parts": 1,
            "cap": self._cap,
        }
        if self._cap:
            plan["parts"] = max(
                (ceil(shard.total / self._cap) for shard in stats.busy.collect()),
                default=1,
            )
        self._checkpoint.write_note(f"cuts/{micro_batch_id}", plan)
        return plan

    def _handle_parts(
        self,
        records: DataFrame,
        stats: _BatchStats,
        first_id: int,
        parts: int,
        cap: int,
    ) -> None:
        """Process each part, reading the first in place and spooling the rest in one pass to avoid a full scan each."""
        spark = records.sparkSession
        spool_dir = self._checkpoint.new_name("spool")
        indexed = with_part_index(records, cap, stats.busy)
        first_splits = _estimate_first_part_splits(records, cap, stats)

        def read_part(part: int) -> DataFrame:
            if part == 0:
                return indexed.filter("part = 0").drop("part")
            part_path = self._checkpoint / f"{spool_dir}/part={part}"
            read_conf = {
                "spark.sql.files.minPartitionNum": str(
                    spark.sparkContext.defaultParallelism
                )
            }
            return read_with_settings(
                spark,
                read_conf,
                lambda session: session.read.schema(records.schema).parquet(part_path),
            )

        try:
            with session_settings(spark, UNSORTED_WRITE_CONF):
                spool_writer = (
                    indexed.filter("part > 0")
                    .write.format("parquet")
                    .options(**SPOOL_OPTIONS)
                )
                spool_writer.partitionBy("part").save(self._checkpoint / spool_dir)
            for batch_id in range(
                max(first_id, self._checkpoint.newest("handled") + 1), first_id + parts
            ):
                self._pass_on(
                    read_part(batch_id - first_id),
                    batch_id,
                    first_splits if batch_id == first_id else None,
                )
                self._checkpoint.write_note(f"handled/{batch_id}", None)
                self._checkpoint.discard(f"handled/{batch_id - 1}")
        finally:
            self._checkpoint.discard(spool_dir)
