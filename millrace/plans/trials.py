"""Queries on load trials and the micro-batches processed during them."""

from pyspark.sql import DataFrame, SparkSession

from millrace.analysis import batches, bottlenecks, sizing, trials
from millrace.sources.tables import read_table, read_tables


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offered load and the resulting throughput, lag and throttling for each load step.

    This replaces looking up each step's time range in a log and reading the charts manually.
    """
    return trials.run_report(
        *read_tables(spark, data_dir, "load_runs", "metric_samples")
    )


def sustained_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per trial, the rate at which lag first exceeded the threshold and the highest rate below it.

    The sustained rate is the primary result of a trial.
    """
    return trials.sustained_rate(
        *read_tables(spark, data_dir, "load_runs", "metric_samples")
    )


def step_resource_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the job's CPU, heap, executor demand and output per load step, to show which grows fastest with load."""
    return trials.step_resource_profile(
        *read_tables(spark, data_dir, "load_runs", "deployments", "metric_samples")
    )


def step_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile batch size and duration per load step, to show whether fetching or writing is the bottleneck."""
    return trials.step_batch_profile(
        *read_tables(spark, data_dir, "load_runs", "deployments", "batch_progress")
    )


def step_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many seconds lag took to recover after each load step ended.

    If lag does not recover, the backlog carries over and makes the next step's metrics look worse than they are.
    """
    return trials.step_recovery_time(
        *read_tables(spark, data_dir, "load_runs", "metric_samples")
    )


def worker_scaling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sustained rates by script and cluster size, to show whether adding workers still helps."""
    return trials.worker_scaling_summary(
        *read_tables(spark, data_dir, "load_runs", "deployments", "metric_samples")
    )


def fit_lag_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to lag in each load step and estimate the hours until data loss at that load."""
    return trials.lag_growth(
        *read_tables(spark, data_dir, "load_runs", "metric_samples")
    )


def diagnose_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the bottleneck that ended each trial's ramp, with supporting metrics, to show what to scale up next."""
    tables = read_tables(
        spark, data_dir, "load_runs", "deployments", "metric_samples", "batch_progress"
    )
    return bottlenecks.diagnose_bottlenecks(*tables)


def ramp_plan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile planned and logged load steps and report each outcome, to check that a trial's result is valid."""
    runs, deployments, samples = read_tables(
        spark, data_dir, "load_runs", "deployments", "metric_samples"
    )
    return sizing.audit_ramps(runs, sizing.planned_steps(deployments), samples)


def shard_sizing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shards required for each stream's peak minute, to find under- or over-provisioned streams."""
    return sizing.shard_needs(
        *read_tables(spark, data_dir, "deployments", "metric_samples")
    )


def batch_overrun_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the batches in each job run that exceeded the trigger interval.

    A job recovers from isolated overruns, but keeps falling behind during a long streak of them.
    """
    return batches.batch_overruns(read_table(spark, data_dir, "batch_progress"))


def offset_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that did not start at the offset their job had reached, indicating lost or duplicate output."""
    return batches.offset_breaks(read_table(spark, data_dir, "batch_progress"))


def fit_batch_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of batch duration against batch size per job, to predict max throughput without a trial."""
    return batches.batch_cost_model(read_table(spark, data_dir, "batch_progress"))
