"""Interleave sources by target weight on a golden-ratio schedule, keeping the data mix stable throughout training."""

from collections.abc import Sequence
from math import gcd, isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from millrace.llm import frames
from millrace.llm.text import WORD_PATTERN
from millrace.operators.running import AggregateSpec, with_running
from millrace.operators.spread import salted_join
from millrace.session import truncate_lineage

STEP_CHOICES = 64


class Mix(NamedTuple):
    """The result of :func:`mix_sources`.

    ``schedule`` defines the training order. It has one row per document piece: its ``slot``, its ``offset`` within the
    slot, its ``source``, ``doc_id`` and ``epoch``, and its ``start`` and ``length`` within the document.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, the ``source_size`` and ``target`` of its
    source, and ``taken``, the total size sampled from the document across all epochs.
    """

    schedule: DataFrame
    documents: DataFrame


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    sources = docs.select(col("source").cast("string").alias("source")).distinct()
    return sources.withColumn("weight", lit(list(cycle))[source_index % len(cycle)])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_size: int = 2048,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Sample ``budget`` times the total size of ``docs``, split across sources in proportion to ``weights``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weights`` has ``source`` and ``weight``. Sizes are word counts
    unless ``size`` provides another measure, such as a token count column. Each target is capped at ``max_epochs``
    times the source size, and any shortfall is redistributed to the other sources by weight.

    Each source is a stream of documents, reshuffled every epoch and split into blocks of ``block_size``. Slot i of the
    schedule is assigned to the source whose share of the unit interval contains (i / phi) mod 1, and a source's n-th
    slot holds its n-th block. The last block is truncated so that each source meets its target to the nearest word.

    Null and empty texts have size 0 and are not sampled; long texts span multiple blocks. Null is treated as a regular
    source, and sources without a positive weight are not sampled. Duplicate rows and rows with null ids count as
    separate documents, and shuffle ties are broken by id. Other columns are ignored; empty input produces an empty mix.
    """
    if budget < 0 or max_epochs < 1 or block_size < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs and block_size must be positive"
        )
    size_expr = regexp_count(frames.text(), lit(WORD_PATTERN)) if size is None else size
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    doc_sizes = docs.select(
        frames.document_key("source"),
        source_key,
        greatest(size_expr.cast("long"), lit(0)).alias("size"),
    )
    doc_sizes = truncate_lineage(
        doc_sizes.withColumn("row", monotonically_increasing_id())
    )
    plan = truncate_lineage(
        _plan_source_quotas(
            doc_sizes,
            weights.select(source_key, "weight"),
            budget,
            max_epochs,
            block_size,
        )
    )
    n_slots, n_docs = (
        total or 0 for total in plan.agg(F.sum("blocks"), F.sum("docs")).first()
    )

    docs_with_quota = salted_join(
        doc_sizes,
        plan.select("origin", "source_size", "target", "quota"),
        ["origin"],
        by=["row"],
    )
    pieces = _split_into_blocks(
        docs_with_quota, n_docs, max_epochs, block_size, seed
    ).join(_assign_slots(plan, n_slots), ["origin", "block"])
    documents = docs_with_quota.join(
        pieces.groupBy("row").agg(F.sum("length").alias("taken")), "row", "left"
    )
    return Mix(
        pieces.select(
            "slot", "offset", "origin.source", "key.doc_id", "epoch", "start", "length"
        ),
        documents.selectExpr(
            "key.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "key",
        ),
    )


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Replicate each full row of ``docs`` as many times as ``mix`` samples it.

    For the one document per source that the mix truncates, the copy count is rounded to the nearest integer.
    """
    copies = F.sum(F.round(try_divide("taken", "size"))).cast("long").alias("times")
    return frames.replicate_rows_by_key(
        docs, frames.document_key("source"), mix.documents.groupBy("key").agg(copies)
    )


def golden_step(n_slots: int) -> int:
    """Return the step near ``n_slots / phi`` that is coprime to ``n_slots`` and spreads points most evenly.

    A coprime step visits each grid point once, so every source gets its exact block count. The discrepancy is bounded
    by the sum of the partial quotients of ``step / n_slots``, which are all 1 for the golden ratio itself.
    """

    def sum_partial_quotients(divisor: int) -> int:
        total, dividend = 0, n_slots
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total

    ideal_step = (isqrt(5 * n_slots * n_slots) - n_slots + 1) // 2
    steps = (
        step
        for step in range(max(ideal_step - STEP_CHOICES, 1), ideal_step + STEP_CHOICES)
        if gcd(step, n_slots) == 1
    )
    return min(
        steps, key=lambda step: (sum_partial_quotients(step), abs(step - ideal_step))
    )


def _plan_source_quotas(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    block_size: int,
) -> DataFrame:
    """Return one row per source with its ``target`` and its contiguous range of schedule points.

    Uses water-filling: sources are exhausted in order of capacity per unit weight. For each source, assume all earlier
    ones are exhausted and divide the remaining budget by the remaining weight. The largest such rate is the one that
    leaves no budget to redistribute.
    """
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("docs")
    )
    weighted_sources = sources.join(
        weights.groupBy("origin").agg(F.sum("weight").alias("weight")), "origin", "left"
    )
    capacity = col("source_size") * max_epochs
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "origin"
    )
    global_window = capacity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return coalesce(
            F.sum(value).over(
                capacity_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        )

    remaining_budget = budget * F.sum("source_size").over(
        global_window
    ) - sum_preceding(capacity)
    per_weight = when(
        weight > 0,
        try_divide(
            remaining_budget, F.sum(weight).over(global_window) - sum_preceding(weight)
        ),
    )
    return (
        weighted_sources.withColumn("per_weight", coalesce(per_weight, lit(0.0)))
        .withColumn(
            "target",
            least(
                F.max("per_weight").over(global_window) * weight,
                capacity.cast("double"),
            ),
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", ceil(col("quota") / block_size))
        .withColumn("first_point", sum_preceding(col("blocks")))
    )


def _assign_slots(plan: DataFrame, n_slots: int) -> DataFrame:
    """Assign each ``slot`` to a source, with ``block`` as its zero-based rank among that source's slots."""
    point_expr = (
        f"bigint(cast(id AS decimal(19)) * {golden_step(n_slots)} % {max(n_slots, 1)})"
    )
    points = plan.sparkSession.range(n_slots).selectExpr(
        "id AS slot", f"{point_expr} AS point"
    )
    source_ranges = plan.filter("blocks > 0").selectExpr(
        "origin", "first_point", "first_point + blocks - 1 AS last_point"
    )
    bin_width = isqrt(n_slots) + 1
    binned_ranges = source_ranges.withColumn(
        "bin",
        expr(
            f"explode(sequence(first_point div {bin_width}, last_point div {bin_width}))"
        ),
    )
    binned_points = points.withColumn("bin", expr(f"point div {bin_width}"))
    slots = binned_points.join(binned_ranges, "bin").filter(
        "point BETWEEN first_point AND last_point"
    )
    bucket = expr(f"slot div {bin_width}")
    aggregates = {"block": AggregateSpec(F.sum, lit(1))}
    return with_running(
        slots.select("origin", "slot"), ["origin"], ["slot"], bucket, aggregates
    ).fillna({"block": 0})


def _split_into_blocks(
    docs_with_quota: DataFrame, n_docs: int, max_epochs: int, block_size: int, seed: int
) -> DataFrame:
    """Split each source's shuffled stream into blocks, up to its quota, and return one row per document piece."""
    epochs = docs_with_quota.filter("size > 0").withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    shuffled = epochs.filter("epoch * source_size < quota").withColumn(
        "lot", xxhash64(lit(seed), "epoch", "key")
    )
    bucket = shiftright("lot", 63 - n_docs.bit_length() // 2)
    aggregates = {"before": AggregateSpec(F.sum, col("size"))}
    streams = (
        with_running(
            shuffled, ["origin", "epoch"], ["lot", "key", "row"], bucket, aggregates
        )
        .withColumn("begin", expr("epoch * source_size + coalesce(before, 0)"))
        .withColumn("stop", expr("least(begin + size, quota)"))
        .filter("begin < stop")
        .withColumn(
            "block",
            expr(
                f"explode(sequence(begin div {block_size:d}, (stop - 1) div {block_size:d}))"
            ),
        )
    )
    block_begin = col("block") * block_size
    piece_begin = greatest("begin", block_begin)
    return streams.select(
        *("origin", "block", "row", "key", "epoch"),
        (piece_begin - block_begin).alias("offset"),
        (piece_begin - col("begin")).alias("start"),
        (least("stop", block_begin + block_size) - piece_begin).alias("length"),
    )
