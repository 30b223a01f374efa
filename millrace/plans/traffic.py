"""Device traffic queries: shard load, ingestion delay, data completeness and device identity."""

from pyspark.sql import DataFrame, SparkSession

from millrace.analysis import devices, fields, shards
from millrace.sources.tables import read_table


def shard_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's share of records, top partition key and peak per-second utilisation.

    Limits apply per shard, so a stream can be throttled while most of its shards are idle.
    """
    return shards.shard_load(read_table(spark, data_dir, "stream_records"))


def approx_hot_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partition keys that account for at least 2% of an hour's records.

    A key always maps to a single shard, so adding shards does not spread its load.
    """
    return shards.hot_partition_keys(read_table(spark, data_dir, "stream_records"))


def field_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each leaf field's fill rate and max string length by event type, to design narrower per-type tables."""
    return fields.fill_profile(read_table(spark, data_dir, "device_events"))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each leaf field. Only low-cardinality fields make good partition columns."""
    return fields.field_cardinality(read_table(spark, data_dir, "device_events"))


def ingest_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report device-to-server delay by hour and device class, to show how long late data keeps arriving."""
    return devices.ingest_delays(read_table(spark, data_dir, "device_events"))


def device_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gaps and duplicates in each device's sequence numbers. Gaps are the only evidence of lost events."""
    return devices.sequence_audit(read_table(spark, data_dir, "device_events"))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices and households per hour, per day and overall, for load forecasting."""
    return devices.active_devices(read_table(spark, data_dir, "device_events"))


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each device to its customer: the connected component of devices linked by user or household ID."""
    return devices.identity_groups(read_table(spark, data_dir, "device_events"))
