"""Analyze batch progress reports for duration, processing cost and offset continuity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    shiftright,
    struct,
    try_divide,
    when,
)

from millrace.functions.clock import period_index
from millrace.limits import BATCH_INTERVAL_MS
from millrace.operators.running import AggregateSpec, with_running

RUN_KEY_COLUMNS = ["job_name", "run_id"]

# Block sizes that bound the range of a job's progress reports sorted by a single task.
BATCH_BLOCK_BITS = 14
TIME_BLOCK_S = 600

# A fit with R-squared below this is treated as flat, since its slope is only floating-point noise.
ZERO_SLOPE_R2_THRESHOLD = 1e-20


def batch_overruns(
    progress: DataFrame, interval_ms: int = BATCH_INTERVAL_MS
) -> DataFrame:
    """Return each run's batch count, throughput, number of interval overruns and longest overrun streak."""
    batches = _deduplicate_batches(progress)
    is_overrun = col("total_ms") > interval_ms
    timed_rows = F.sum(when(isnotnull("total_ms"), col("input_rows")))
    totals = batches.groupBy(*RUN_KEY_COLUMNS).agg(
        count("*").alias("batches"),
        F.sum("input_rows").alias("input_rows"),
        count_if(is_overrun).alias("overruns"),
        F.max("total_ms").alias("max_ms"),
        try_divide(timed_rows * 1000.0, F.sum("total_ms")).alias("rows_per_s"),
    )
    # Gaps and islands: the batch ID minus the count of earlier overruns is constant within a streak.
    block = shiftright("batch_id", BATCH_BLOCK_BITS)
    ranked_overruns = with_running(
        batches.filter(is_overrun),
        RUN_KEY_COLUMNS,
        ["batch_id"],
        block,
        {"earlier": AggregateSpec(F.sum, lit(1))},
    )
    streaks = ranked_overruns.groupBy(
        *RUN_KEY_COLUMNS, col("batch_id") - coalesce("earlier", lit(0))
    ).count()
    longest_streaks = streaks.groupBy(*RUN_KEY_COLUMNS).agg(
        F.max("count").alias("longest_streak")
    )
    report = totals.join(longest_streaks, RUN_KEY_COLUMNS, "left").fillna(
        0, "longest_streak"
    )
    return report.select(
        *RUN_KEY_COLUMNS,
        "batches",
        "input_rows",
        "overruns",
        "longest_streak",
        "max_ms",
        "rows_per_s",
    )


def offset_breaks(progress: DataFrame) -> DataFrame:
    """Find batches that did not start at the job's expected offset: a 'gap' skips records, a 'replay' rereads them."""
    batches = progress.select(
        *RUN_KEY_COLUMNS, "batch_id", "started_ts", "start_offset", "end_offset"
    ).distinct()
    running_aggs = {
        "expected_offset": AggregateSpec(F.max, col("end_offset")),
        "previous": AggregateSpec(F.max, struct("started_ts", "run_id")),
    }
    block = period_index("started_ts", TIME_BLOCK_S)
    with_previous = with_running(
        batches, ["job_name"], ["started_ts", "run_id", "batch_id"], block, running_aggs
    )
    offset_delta = col("start_offset") - col("expected_offset")
    return with_previous.filter(offset_delta != 0).select(
        *RUN_KEY_COLUMNS,
        "batch_id",
        "started_ts",
        "start_offset",
        "expected_offset",
        when(offset_delta > 0, "gap").otherwise("replay").alias("kind"),
        F.abs(offset_delta).alias("distance"),
        (col("previous.run_id") != col("run_id")).alias("after_restart"),
    )


def batch_cost_model(
    progress: DataFrame, interval_ms: int = BATCH_INTERVAL_MS
) -> DataFrame:
    """Fit each job's fixed and per-row batch cost by least squares, and estimate its maximum sustainable input rate."""
    sizes_vary = F.min("input_rows") < F.max("input_rows")
    durations_vary = F.min("total_ms") < F.max("total_ms")
    fits = (
        _deduplicate_batches(progress)
        .filter(isnotnull("total_ms"))
        .groupBy("job_name")
        .agg(
            count("*").alias("batches"),
            when(sizes_vary, regr_intercept("total_ms", "input_rows")).alias(
                "overhead_ms"
            ),
            when(sizes_vary, regr_slope("total_ms", "input_rows")).alias("ms_per_row"),
            when(sizes_vary & durations_vary, regr_r2("total_ms", "input_rows")).alias(
                "r2"
            ),
        )
    )
    headroom_ms = interval_ms - col("overhead_ms")
    saturates = (
        (col("ms_per_row") > 0)
        & (col("r2") > ZERO_SLOPE_R2_THRESHOLD)
        & (headroom_ms > 0)
    )
    return fits.withColumn(
        "capacity_per_s",
        when(saturates, headroom_ms / col("ms_per_row") / (interval_ms / 1000)),
    )


def _deduplicate_batches(progress: DataFrame) -> DataFrame:
    """Drop duplicate progress reports for the same batch."""
    return progress.select(
        *RUN_KEY_COLUMNS, "batch_id", "input_rows", "timing.total_ms"
    ).distinct()
