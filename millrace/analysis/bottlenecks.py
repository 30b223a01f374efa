"""Identify the bottleneck that ended each load trial's ramp and report the supporting metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from millrace.analysis.metrics import job_samples
from millrace.analysis.sizing import planned_steps
from millrace.analysis.trials import measure_steps, run_report
from millrace.functions.clock import plus_seconds
from millrace.functions.series import statistic
from millrace.limits import LAG_LIMIT_MS, RESOURCE_LINE, STEP_PAUSE_S
from millrace.session import truncate_lineage

THROTTLE_LIMIT_PCT = 1.0

# At or above this utilization, lag is attributed to the resource even if the job also restarted.
SATURATION_THRESHOLD = 0.75

RESOURCE_METRICS = ("cpu_all", "heap_all", "cpu_driver", "heap_driver")


def diagnose_bottlenecks(
    runs: DataFrame,
    deployments: DataFrame,
    samples: DataFrame,
    progress: DataFrame,
    lag_limit_ms: float = LAG_LIMIT_MS,
    plan: DataFrame | None = None,
) -> DataFrame:
    """Return the last healthy rate, the subsequent limiting step and the ``bottleneck`` for each stream in the run log.

    A step is healthy if its producers succeeded and both write throttling and measured lag were within their limits.
    Problems followed by a healthy step are treated as transient. Among the steps after the last healthy one, the
    limiting step is the first with throttling or lag, falling back to the first overall. The bottleneck is

    * 'shard_limits' if that step's writes were throttled;
    * 'restart' if the job restarted during or just before the step and no resource was saturated;
    * 'executor_cpu', 'memory' or 'driver' (CPU or heap) if the job lagged, by highest utilization above 50%;
    * 'producers' if they failed or stopped early while the job kept up;
    * 'none' if the job kept up with the complete ramp, or 'undetermined' if the metrics are inconclusive.

    A complete ramp consists of the stream's steps in ``plan``, derived by default from its deployment's workers. If
    a stream has no planned steps, a ramp that ends in a healthy step is considered complete.
    """
    planned_counts = (
        (plan or planned_steps(deployments))
        .groupBy("stream_name")
        .agg(count("*").alias("planned"))
    )
    ramps = _find_limiting_steps(run_report(runs, samples), lag_limit_ms).join(
        planned_counts, "stream_name", "left"
    )
    trials = truncate_lineage(
        ramps.join(deployments.select("stream_name", "job_name"), "stream_name", "left")
    )
    resource_aggs = (statistic("avg", metric) for metric in RESOURCE_METRICS)
    utilization = measure_steps(
        trials, job_samples(samples, *RESOURCE_METRICS), "job_name", *resource_aggs
    )

    with_pause = trials.withColumn("start_ts", plus_seconds("start_ts", -STEP_PAUSE_S))
    restarts = measure_steps(
        with_pause,
        _find_restart_boundaries(progress),
        "job_name",
        lit(True).alias("restarted"),
    )
    diagnostics = utilization.join(
        restarts.select("stream_name", "restarted"), "stream_name"
    ).fillna(False, "restarted")
    return diagnostics.select(
        "stream_name",
        "job_name",
        _classify_bottleneck(lag_limit_ms).alias("bottleneck"),
        "steps",
        "last_healthy_rate",
        col("offered_rate").alias("limiting_rate"),
        "read_per_s",
        "worst_lag_ms",
        "throttled_pct",
        *RESOURCE_METRICS,
        "restarted",
    )


def _find_limiting_steps(steps: DataFrame, lag_limit_ms: float) -> DataFrame:
    """Return one row per stream with its limiting step's columns, which are null if the last step was healthy."""
    exceeds_limit = (col("worst_lag_ms") > lag_limit_ms) | (
        col("throttled_pct") > THROTTLE_LIMIT_PCT
    )
    is_overloaded = coalesce(exceeds_limit, lit(False))
    is_healthy = (
        (col("rate") > 0) & ~col("failed") & isnotnull("worst_lag_ms") & ~is_overloaded
    )
    stream_window = Window.partitionBy("stream_name")
    ramps = steps.withColumn(
        "healthy_until", F.max(when(is_healthy, col("rate"))).over(stream_window)
    )
    sort_key = when(
        col("rate") > coalesce("healthy_until", lit(0)), struct(~is_overloaded, "rate")
    )
    step_struct = struct(*(name for name in steps.columns if name != "stream_name"))
    limiting_steps = ramps.groupBy("stream_name").agg(
        count("*").alias("steps"),
        F.max(when(is_healthy, col("offered_rate"))).alias("last_healthy_rate"),
        min_by(step_struct, sort_key).alias("step"),
    )
    return limiting_steps.select("stream_name", "steps", "last_healthy_rate", "step.*")


def _find_restart_boundaries(progress: DataFrame) -> DataFrame:
    """Return the ``ts`` of the last batch before and the first batch after each job restart."""
    job_runs = progress.groupBy("job_name", "run_id").agg(
        F.min("started_ts").alias("up"), F.max("started_ts").alias("down")
    )
    previous_run_end = lag("down").over(
        Window.partitionBy("job_name").orderBy("up", "run_id")
    )
    restarts = job_runs.withColumn("went_down", previous_run_end).filter(
        isnotnull("went_down")
    )
    return restarts.select("job_name", explode(array("went_down", "up")).alias("ts"))


def _classify_bottleneck(lag_limit_ms: float) -> Column:
    max_usage = coalesce(greatest(*RESOURCE_METRICS), lit(0.0))
    resource = when(max_usage == col("cpu_all"), "executor_cpu").when(
        max_usage == col("heap_all"), "memory"
    )
    is_lagging = col("worst_lag_ms") > lag_limit_ms
    stopped_early = isnull("last_healthy_rate") | (col("steps") < col("planned"))
    return (
        when(isnull("rate"), when(stopped_early, "producers").otherwise("none"))
        .when(col("throttled_pct") > THROTTLE_LIMIT_PCT, "shard_limits")
        .when(col("restarted") & (max_usage < SATURATION_THRESHOLD), "restart")
        .when(is_lagging & (max_usage > RESOURCE_LINE), resource.otherwise("driver"))
        .when(is_lagging | ~col("failed"), "undetermined")
        .otherwise("producers")
    )
