"""Analyze load trials, in which producers ramp up their rate in steps to find a job's maximum sustained throughput.

Samples are joined to steps by time bucket and aggregated to one row per step. Only those aggregated rows are ever
grouped by stream: about a dozen per stream, regardless of the number of producers and samples.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    regr_slope,
    try_divide,
    unix_micros,
    when,
)

from millrace.analysis.metrics import job_samples, stream_samples
from millrace.functions.clock import HOUR_S, MICROS_PER_S, plus_seconds, seconds_between
from millrace.functions.series import percent, value_of
from millrace.limits import (
    BATCH_INTERVAL_MS,
    LAG_LIMIT_MS,
    RESOURCE_LINE,
    RETENTION_MS,
    STEP_PAUSE_S,
)
from millrace.operators.intervals import join_intervals
from millrace.operators.quantiles import median, value_counts, with_ranks

STEP_KEY_COLUMNS = ["stream_name", "rate"]


def load_steps(runs: DataFrame) -> DataFrame:
    """Return one row per stream and per-producer rate, spanning the runs of all its producers."""
    producer_count = count_distinct("producer")
    return runs.groupBy(*STEP_KEY_COLUMNS).agg(
        producer_count.alias("producers"),
        (col("rate") * producer_count).alias("offered_rate"),
        bool_or(col("status") != "SUCCESS").alias("failed"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
    )


def measure_steps(
    steps: DataFrame, samples: DataFrame, join_key: str, *agg_exprs: Column
) -> DataFrame:
    """Add aggregates of the samples that match each step on ``join_key`` and time range. Unmatched steps are kept."""
    intervals = steps.select(
        *dict.fromkeys([*STEP_KEY_COLUMNS, join_key]), "start_ts", "end_ts"
    )
    return steps.join(
        join_intervals(samples, intervals, join_key)
        .groupBy(*STEP_KEY_COLUMNS)
        .agg(*agg_exprs),
        STEP_KEY_COLUMNS,
        "left",
    )


def run_report(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each step's offered rate, records read per second, maximum lag and percentage of throttled writes."""
    step_metrics = measure_steps(
        load_steps(runs),
        stream_samples(
            samples, "read_records", "read_lag_ms", "put_throttled", "put_total"
        ),
        "stream_name",
        F.sum(value_of("read_records")).alias("read_per_s"),
        F.max(value_of("read_lag_ms")).alias("worst_lag_ms"),
        percent(F.sum(value_of("put_throttled")), F.sum(value_of("put_total"))).alias(
            "throttled_pct"
        ),
    )
    return step_metrics.withColumn(
        "read_per_s", try_divide("read_per_s", seconds_between("start_ts", "end_ts"))
    )


def sustained_rate(
    runs: DataFrame, samples: DataFrame, lag_limit_ms: float = LAG_LIMIT_MS
) -> DataFrame:
    """Return each stream's highest sustained rate below the lowest rate that breached the lag limit.

    A step is evaluated only if its rate is positive, all its producers succeeded and its lag was measured.
    """
    lag_samples = stream_samples(samples, "read_lag_ms")
    steps = measure_steps(
        load_steps(runs),
        lag_samples,
        "stream_name",
        F.max("value").alias("worst_lag_ms"),
    )
    is_eligible = (col("rate") > 0) & ~col("failed") & isnotnull("worst_lag_ms")
    breach_rate = when(
        is_eligible & (col("worst_lag_ms") > lag_limit_ms), col("offered_rate")
    )
    with_first_breach = steps.withColumn(
        "first_breach_rate", F.min(breach_rate).over(Window.partitionBy("stream_name"))
    )
    is_sustained = is_eligible & (
        isnull("first_breach_rate") | (col("offered_rate") < col("first_breach_rate"))
    )
    return with_first_breach.groupBy("stream_name").agg(
        count_if(is_eligible).alias("judged_steps"),
        F.min("first_breach_rate").alias("first_breach_rate"),
        F.max(when(is_sustained, col("offered_rate"))).alias("sustained_rate"),
    )


def step_resource_profile(
    runs: DataFrame, deployments: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return CPU usage, heap usage, executors needed and bytes written for each step with a matching deployment."""
    steps = load_steps(runs).join(deployments, "stream_name")
    cpu = value_of("cpu_all")
    return measure_steps(
        steps.select(
            *STEP_KEY_COLUMNS,
            "job_name",
            "workers",
            "offered_rate",
            "start_ts",
            "end_ts",
        ),
        job_samples(
            samples, "cpu_all", "heap_all", "executors_needed", "storage_write_bytes"
        ),
        "job_name",
        avg(cpu).alias("avg_cpu"),
        avg((cpu > RESOURCE_LINE).cast("int")).alias("busy_share"),
        F.max(value_of("heap_all")).alias("peak_heap"),
        F.max(value_of("executors_needed")).alias("peak_executors_needed"),
        F.sum(value_of("storage_write_bytes")).alias("written_bytes"),
    ).drop("start_ts", "end_ts")


def step_batch_profile(
    runs: DataFrame, deployments: DataFrame, progress: DataFrame
) -> DataFrame:
    """Summarize the micro-batches started during each step: size, timing breakdown and batch interval overruns."""
    steps = load_steps(runs).join(deployments, "stream_name")
    batch_reports = progress.selectExpr(
        "job_name", "run_id", "batch_id", "started_ts AS ts", "input_rows", "timing.*"
    )
    profile = measure_steps(
        steps.select(
            *STEP_KEY_COLUMNS, "job_name", "offered_rate", "start_ts", "end_ts"
        ),
        batch_reports.distinct(),
        "job_name",
        count("*").alias("batches"),
        count_if(col("total_ms") > BATCH_INTERVAL_MS).alias("overruns"),
        *(
            avg(name).alias(f"avg_{name}")
            for name in ("input_rows", "fetch_ms", "write_ms", "total_ms")
        ),
    )
    return profile.fillna(0, ["batches", "overruns"]).drop("start_ts", "end_ts")


def step_recovery_time(
    runs: DataFrame,
    samples: DataFrame,
    lag_limit_ms: float = LAG_LIMIT_MS,
    pause_s: int = STEP_PAUSE_S,
) -> DataFrame:
    """Return when lag recovered and stayed within the limit in the pause after each step, or null if it never did."""
    steps = runs.groupBy(*STEP_KEY_COLUMNS).agg(F.max("end_ts").alias("end_ts"))
    pauses = steps.withColumn("pause_end", plus_seconds("end_ts", pause_s))
    lag_samples = stream_samples(samples, "read_lag_ms")

    def join_pause_samples(intervals: DataFrame) -> DataFrame:
        return join_intervals(
            lag_samples, intervals, "stream_name", start="end_ts", end="pause_end"
        )

    peaks = (
        join_pause_samples(pauses)
        .groupBy(*pauses.columns)
        .agg(
            F.max("value").alias("peak_lag_ms"),
            F.max(when(col("value") > lag_limit_ms, col("ts"))).alias("last_breach"),
        )
    )
    is_recovered = isnull("last_breach") | (col("ts") > col("last_breach"))
    recovered_ts = F.min(when(is_recovered, col("ts"))).alias("recovered_ts")
    recoveries = (
        join_pause_samples(peaks)
        .groupBy(*STEP_KEY_COLUMNS, "peak_lag_ms")
        .agg(recovered_ts)
    )
    return steps.join(recoveries, STEP_KEY_COLUMNS, "left").withColumn(
        "recovery_s", seconds_between("end_ts", "recovered_ts")
    )


def worker_scaling_summary(
    runs: DataFrame, deployments: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return the min, median and max sustained rate by script and cluster size, plus the median rate per worker."""
    group_cols = ["script", "workers"]
    rate_counts = value_counts(
        deployments.join(sustained_rate(runs, samples), "stream_name"),
        group_cols,
        col("sustained_rate"),
    )
    rate_stats = (
        with_ranks(rate_counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("rated"),
            F.min("value").alias("min_rate"),
            median().alias("median_rate"),
            F.max("value").alias("max_rate"),
        )
    )
    trial_counts = deployments.groupBy(*group_cols).agg(count("*").alias("trials"))
    summary = trial_counts.join(rate_stats, group_cols, "left").fillna(0, "rated")
    return summary.withColumn("rate_per_worker", try_divide("median_rate", "workers"))


def lag_growth(
    runs: DataFrame, samples: DataFrame, retention_ms: int = RETENTION_MS
) -> DataFrame:
    """Fit a least-squares line to each step's lag and forecast the hours until unread records expire.

    Growth of up to 1 ms per second is treated as noise and produces no forecast.
    """
    elapsed_us = unix_micros("ts") - unix_micros("start_ts")
    slope = when(
        F.min("ts") < F.max("ts"), regr_slope("value", elapsed_us) * MICROS_PER_S
    )
    avg_remaining_s = avg(seconds_between("ts", "end_ts"))
    lag_trends = measure_steps(
        load_steps(runs),
        stream_samples(samples, "read_lag_ms"),
        "stream_name",
        count("*").alias("samples"),
        slope.alias("growth_ms_per_s"),
        (avg("value") + slope * avg_remaining_s).alias("end_lag_ms"),
    )
    hours_to_loss = (retention_ms - col("end_lag_ms")) / col("growth_ms_per_s") / HOUR_S
    forecast = when(
        col("growth_ms_per_s") > 1, greatest(hours_to_loss, lit(0.0))
    ).alias("hours_to_loss")
    return lag_trends.fillna(0, "samples").select(
        *STEP_KEY_COLUMNS, "samples", "growth_ms_per_s", "end_lag_ms", forecast
    )
