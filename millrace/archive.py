"""Batch jobs that load historical data into one flat table, with the same leaf columns as the streaming jobs.

Both jobs fully overwrite their output table, so reruns are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, xxhash64
from pyspark.sql.types import StructType

from millrace.operators.flatten import (
    flat_schema,
    flatten_for_table,
    lower_case_columns,
)
from millrace.schema import TABLE_SCHEMAS
from millrace.session import WIDE_ROW_CONF, truncate_lineage, session_settings
from millrace.sinks.tables import Table
from millrace.sources.landed_csv import parse_records

# Coalesce rebalanced partitions by target size rather than parallelism, even if that leaves cores idle.
LARGE_FILE_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def backfill(events: DataFrame, output_path: str, separator: str = "_") -> DataFrame:
    """Flatten arbitrarily nested events, overwrite the table at ``output_path`` and return its contents."""
    table = Table(events.sparkSession, output_path)
    with session_settings(events.sparkSession, WIDE_ROW_CONF):
        table.replace(flatten_for_table(events, separator))
    return table.read()


def compact_csv(
    files: DataFrame,
    output_path: str,
    schema: StructType = TABLE_SCHEMAS["device_events"],
) -> DataFrame:
    """Compact small CSV files into a few large files in the typed table ``<output_path>/events``, and return it.

    Files with identical content are treated as repeated writes of one batch and deduplicated. Corrupt records go to
    the ``quarantine`` table with their source file path.
    """
    spark = files.sparkSession
    events, quarantine = (
        Table(spark, f"{output_path}/{name}") for name in ("events", "quarantine")
    )
    # All files start with the same long header, so group by a hash first to avoid costly string comparisons in the sort.
    unique_files = files.groupBy(xxhash64("content"), "content").agg(
        F.min("file_path").alias("file_path")
    )
    parsed = parse_records(unique_files, flat_schema(schema)).toDF(
        *flat_schema(schema, "_").names, "_damage"
    )
    with session_settings(spark, WIDE_ROW_CONF):
        records = truncate_lineage(lower_case_columns(parsed))
        quarantine.replace(records.filter(isnotnull("_damage")).select("_damage.*"))
    with session_settings(spark, WIDE_ROW_CONF | LARGE_FILE_CONF):
        events.replace(
            records.filter(isnull("_damage")).drop("_damage").hint("rebalance")
        )
    return events.read()
