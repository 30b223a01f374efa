"""Check a load trial's setup: whether the ramp ran as planned and whether the stream had enough shards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    sequence,
    struct,
    when,
)

from millrace.analysis.metrics import stream_periods, stream_samples
from millrace.analysis.trials import STEP_KEY_COLUMNS, load_steps, measure_steps
from millrace.functions.clock import seconds_between
from millrace.functions.series import percent
from millrace.limits import PERIOD_S, SHARD_LIMITS_PER_S

# Ramp plan, in records per second across all producers. The range brackets the workers' expected throughput.
EXPECTED_RATE_PER_WORKER = 1000
RAMP_BELOW = 5000
RAMP_ABOVE = 6000
RAMP_STEP = 1000
WORKERS_PER_PRODUCER = 10

# Maps each producer or consumer demand metric (including throttled writes) to the shard limit that applies to it.
DEMAND_METRICS = {
    "put_total": "incoming_records",
    "put_bytes": "incoming_bytes",
    "read_bytes": "read_bytes",
}


def planned_steps(deployments: DataFrame) -> DataFrame:
    """Return one row per step of each deployment's ramp, with the per-producer ``rate`` and ``planned_producers``."""
    producer_count = greatest(ceil(col("workers") / WORKERS_PER_PRODUCER), lit(1))
    expected_rate = col("workers") * float(EXPECTED_RATE_PER_WORKER)
    sequence_args = (
        ceil(total / producer_count)
        for total in (
            expected_rate - RAMP_BELOW,
            expected_rate + RAMP_ABOVE,
            lit(RAMP_STEP),
        )
    )
    rates = explode(sequence(*sequence_args).try_cast("array<int>"))
    return deployments.select(
        "stream_name", rates.alias("rate"), producer_count.alias("planned_producers")
    )


def audit_ramps(runs: DataFrame, plan: DataFrame, samples: DataFrame) -> DataFrame:
    """Return every planned or logged step with its ``outcome`` and the percentage of offered records that arrived.

    ``plan`` comes from :func:`planned_steps` or from the producer log headers.

    The outcome is 'not_run', 'unplanned', 'failed', 'short_of_producers' or 'as_planned'. Use ``arrived_pct`` to detect
    jobs that appear to sustain a rate they never actually received.
    """
    arrivals = stream_samples(samples, "incoming_records")
    logged_steps = measure_steps(
        load_steps(runs), arrivals, "stream_name", F.sum("value").alias("arrived")
    )
    outcome = (
        when(isnull("producers"), "not_run")
        .when(isnull("planned_producers"), "unplanned")
        .when(col("failed"), "failed")
        .when(col("producers") < col("planned_producers"), "short_of_producers")
        .otherwise("as_planned")
    )
    offered_records = when(
        col("rate") > 0, col("offered_rate") * seconds_between("start_ts", "end_ts")
    )
    return logged_steps.join(plan, STEP_KEY_COLUMNS, "full").select(
        *STEP_KEY_COLUMNS,
        outcome.alias("outcome"),
        "planned_producers",
        "producers",
        "offered_rate",
        percent("arrived", offered_records).alias("arrived_pct"),
    )


def shard_needs(
    deployments: DataFrame, samples: DataFrame, headroom: float = 0.25
) -> DataFrame:
    """Compare each deployment's provisioned shards with the number required for its peak minute plus ``headroom``.

    ``peak_shards`` is that minute's demand in shards, and ``limited_by`` is the bottleneck metric.
    """
    per_minute = stream_periods(samples, **dict.fromkeys(DEMAND_METRICS, "sum"))
    demands = per_minute.unpivot(
        ["stream_name", "period_start"], list(DEMAND_METRICS), "metric", "total"
    ).dropna()
    shard_limits = map_from_arrays(
        lit(list(DEMAND_METRICS)),
        lit([SHARD_LIMITS_PER_S[name] for name in DEMAND_METRICS.values()]),
    )
    shard_demand = col("total") / shard_limits[col("metric")] / PERIOD_S
    earliest_peak = F.min(struct(-shard_demand, "period_start", "metric"))
    peaks = demands.groupBy("stream_name").agg(
        F.max(shard_demand).alias("peak_shards"),
        earliest_peak["period_start"].alias("peak_start"),
        earliest_peak["metric"].alias("limited_by"),
        greatest(ceil(F.max(shard_demand) * (1 + headroom)), lit(1)).alias(
            "needed_shards"
        ),
    )
    with_peaks = deployments.select("stream_name", "shards").join(
        peaks, "stream_name", "left"
    )
    return with_peaks.withColumn("spare_shards", col("shards") - col("needed_shards"))
