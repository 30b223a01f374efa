"""Device reports: ingestion delays, missing events, active device counts and identity resolution."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    shiftright,
    timestamp_millis,
    when,
)

from millrace.functions.clock import DAY_S, HOUR_S, in_calendar, period_start
from millrace.functions.sketches import distinct_sketch
from millrace.limits import BATCH_INTERVAL_MS
from millrace.operators.components import connected_components
from millrace.operators.quantiles import percentile, value_counts, with_ranks
from millrace.operators.running import AggregateSpec, with_group_totals, with_running
from millrace.session import truncate_lineage

# A single task sorts at most 2**16 sequence numbers per device.
COUNTER_BLOCK_BITS = 16


def event_type_totals(events: DataFrame) -> DataFrame:
    """Aggregate by event type, reading every struct to expose mismatches between a table's keys and its files."""
    return events.groupBy("eventtype").agg(
        count("*").alias("events"),
        count_distinct("udid").alias("devices"),
        count("event.action").alias("with_action"),
        count("appdata.name").alias("with_app"),
        count("header.host").alias("with_host"),
        F.max("event.mediaId").alias("max_media_id"),
        F.max("timestamp").alias("last_timestamp"),
    )


def ingest_delays(
    events: DataFrame, late_after_ms: int = BATCH_INTERVAL_MS
) -> DataFrame:
    """Summarize the delay from device event time to server ingestion time, by ingestion hour and device class."""
    keys = ["hour_start", "deviceclass"]
    valid_events = events.filter(
        in_calendar("timestamp") & in_calendar("ingestiontimestamp")
    )
    hourly = valid_events.withColumn(
        "hour_start", period_start(timestamp_millis("ingestiontimestamp"), HOUR_S)
    )
    delay_counts = value_counts(
        hourly, keys, col("ingestiontimestamp") - col("timestamp")
    )
    return (
        with_ranks(delay_counts, keys)
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("events"),
            F.sum(when(col("value") < 0, col("weight")).otherwise(0)).alias("ahead"),
            F.sum(when(col("value") > late_after_ms, col("weight")).otherwise(0)).alias(
                "late"
            ),
            percentile(50).alias("p50_ms"),
            percentile(99).alias("p99_ms"),
            F.max("value").alias("max_ms"),
        )
    )


def sequence_audit(events: DataFrame) -> DataFrame:
    """Count missing and duplicate events per device using its sequence numbers."""
    valid_events = events.filter(
        isnotnull("udid") & col("sequenceid").rlike(r"\A[0-9]{1,18}\z")
    )
    seq_counts = value_counts(
        valid_events, ["udid"], col("sequenceid").try_cast("bigint")
    )
    block = shiftright("value", COUNTER_BLOCK_BITS)
    with_previous = with_running(
        seq_counts,
        ["udid"],
        ["value"],
        block,
        {"previous": AggregateSpec(F.max, col("value"))},
    )
    gap_size = coalesce(col("value") - col("previous") - 1, lit(0))
    return with_previous.groupBy("udid").agg(
        F.sum("weight").alias("events"),
        F.min("value").alias("first_no"),
        F.max("value").alias("last_no"),
        F.sum(col("weight") - 1).alias("repeats"),
        F.sum(gap_size).alias("missing"),
        count_if(gap_size > 0).alias("gaps"),
        F.max(gap_size).alias("longest_gap"),
    )


def active_devices(events: DataFrame) -> DataFrame:
    """Estimate distinct devices and households per hour, per day and overall by merging hourly HLL sketches."""
    hour = period_start(timestamp_millis("ingestiontimestamp"), HOUR_S).alias("hour")
    hourly_sketches = (
        events.filter(in_calendar("ingestiontimestamp"))
        .groupBy(hour)
        .agg(
            count("*").alias("events"),
            expr(distinct_sketch("udid")).alias("devices"),
            expr(distinct_sketch("hhid")).alias("households"),
        )
    )
    aggs = (
        coalesce(F.sum("events"), lit(0)).alias("events"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("devices", "households")
        ),
    )
    rollups = {
        "hour": hourly_sketches.groupBy(col("hour").alias("period_start")).agg(*aggs),
        "day": hourly_sketches.groupBy(
            period_start("hour", DAY_S).alias("period_start")
        ).agg(*aggs),
        "all": hourly_sketches.agg(
            lit(None).cast("timestamp").alias("period_start"), *aggs
        ),
    }
    return reduce(
        DataFrame.union,
        (df.select(lit(grain).alias("grain"), "*") for grain, df in rollups.items()),
    )


def identity_groups(events: DataFrame) -> DataFrame:
    """Assign devices to connected components via shared users and households, labeling each by its minimum ``udid``."""
    identities = explode(
        create_map(lit("user"), "userid", lit("household"), "hhid")
    ).alias("kind", "id")
    identity_links = truncate_lineage(
        events.filter(isnotnull("udid")).select("udid", identities).distinct()
    )
    # Linking each device to one hub device per user or household connects them all without generating every pair.
    with_hubs = with_group_totals(
        identity_links.filter(isnotnull("id")),
        ["kind", "id"],
        "udid",
        hub=AggregateSpec(F.min, col("udid")),
    )
    components = connected_components(with_hubs.selectExpr("udid AS a", "hub AS b"))

    devices = (
        identity_links.select("udid")
        .distinct()
        .join(components.withColumnRenamed("node", "udid"), "udid", "left")
    )
    members = truncate_lineage(
        devices.withColumn("component", coalesce("component", "udid"))
    )
    group_aggs = {
        "group_udid": AggregateSpec(F.min, col("udid")),
        "group_devices": AggregateSpec(F.sum, lit(1)),
    }
    return with_group_totals(members, ["component"], "udid", **group_aggs).drop(
        "component"
    )
