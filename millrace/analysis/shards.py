"""Analyze the distribution of a stream's records across shards and partition keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    inline,
    negative,
    octet_length,
    struct,
    unix_seconds,
)

from millrace.functions.clock import HOUR_S, period_start
from millrace.limits import SHARD_LIMITS_PER_S


def shard_load(records: DataFrame) -> DataFrame:
    """Return each shard's share of records, hottest key, and peak utilization of its per-second write limits."""
    per_second = records.groupBy("shard", unix_seconds("arrival_ts")).agg(
        count("*").alias("records"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
    )
    utilization = greatest(
        col("records") / SHARD_LIMITS_PER_S["incoming_records"],
        col("payload_bytes") / SHARD_LIMITS_PER_S["incoming_bytes"],
    )
    traffic = per_second.groupBy("shard").agg(
        F.sum("records").alias("records"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.max(utilization).alias("peak_use"),
    )
    top_key = F.min(struct(negative("count"), "partition_key"))["partition_key"]
    key_stats = (
        records.groupBy("shard", "partition_key")
        .count()
        .groupBy("shard")
        .agg(
            count("*").alias("key_count"),
            top_key.alias("top_key"),
            F.max("count").alias("top_key_records"),
        )
    )
    record_share = (col("records") / records.select(count("*")).scalar()).alias(
        "record_share"
    )
    return traffic.join(key_stats, "shard").select(
        "shard",
        "records",
        "payload_bytes",
        record_share,
        "key_count",
        "top_key",
        "top_key_records",
        "peak_use",
    )


def hot_partition_keys(records: DataFrame, share: float = 0.02) -> DataFrame:
    """Return all keys with at least ``share`` of an hour's records, and none with less than half that share.

    Uses an hourly frequent-items sketch instead of exact per-key counts, so shuffle size does not grow with the number
    of devices. The sketch is sized to keep its error well below the ``share / 4`` margin on either side of the cutoff.
    """
    top_k = int(2 / share) + 1
    max_items_tracked = int(50 / share)
    hourly_top_keys = records.groupBy(
        period_start("arrival_ts", HOUR_S).alias("hour_start")
    ).agg(
        count("*").alias("hour_records"),
        expr(f"approx_top_k(partition_key, {top_k}, {max_items_tracked})").alias("top"),
    )
    key_counts = hourly_top_keys.select(
        "hour_start", "hour_records", inline("top").alias("partition_key", "records")
    )
    hot_keys = key_counts.filter(col("records") >= col("hour_records") * (0.75 * share))
    return hot_keys.select("hour_start", "partition_key", "hour_records", "records")


def shard_totals(records: DataFrame) -> DataFrame:
    """Return the record count, total payload size and sequence number range for each shard."""
    return records.groupBy("shard").agg(
        count("*").alias("records"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
        F.min("seq_no").alias("first_seq_no"),
        F.max("seq_no").alias("last_seq_no"),
    )
