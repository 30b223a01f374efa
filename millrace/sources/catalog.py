"""External catalog tables that let jobs look up their input by name.

A table holds either events, in typed columns, or raw records, whose ``payload`` is a JSON-encoded event. A table
of raw records stores the declared payload schema in the metadata of that column.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.types import StructField, StructType

from millrace.functions.paths import sql_string_literal, quoted
from millrace.operators.flatten import lower_case_columns
from millrace.schema import EVENT_SCHEMA, STRING, TABLE_SCHEMAS
from millrace.storage import Folder

DECLARED_SCHEMA = "declared_schema"

# Kafka offsets are unique only within a partition. Packing the partition into the low bits gives a unique seq_no.
PARTITION_BITS = 16


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    location_clause = f"LOCATION {sql_string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {'.'.join(map(quoted, name.split('.')))} {location_clause}"
    )


def register_events(
    spark: SparkSession,
    table: str,
    location: str,
    schema: StructType = EVENT_SCHEMA,
    file_format: str = "json",
) -> None:
    """Register a directory of event files. For JSON, field names in ``schema`` must match the keys exactly."""
    _create_table_if_missing(spark, table, location, schema, file_format)


def register_records(
    spark: SparkSession,
    table: str,
    location: str,
    payload_schema: StructType = EVENT_SCHEMA,
    file_format: str = "parquet",
) -> None:
    """Register a directory of raw stream records, together with their declared payload schema."""
    payload_field = StructField(
        "payload", STRING, metadata={DECLARED_SCHEMA: payload_schema.json()}
    )
    schema = StructType(
        [
            payload_field if field.name == "payload" else field
            for field in TABLE_SCHEMAS["stream_records"]
        ]
    )
    _create_table_if_missing(spark, table, location, schema, file_format)


def register_parquet_table(
    spark: SparkSession, table: str, location: str, schema_name: str
) -> None:
    """Register Parquet files using the service table schema named ``schema_name``."""
    if schema_name == "stream_records":
        register_records(spark, table, location)
    else:
        _create_table_if_missing(
            spark, table, location, TABLE_SCHEMAS[schema_name], "parquet"
        )


def register_kafka_view(
    messages: DataFrame, view: str, payload_schema: StructType = EVENT_SCHEMA
) -> None:
    """Register a stream with Spark's Kafka source schema as a temporary ``view`` of raw records."""
    messages.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("seq_no"),
        col("partition").alias("shard"),
        col("key").cast("string").alias("partition_key"),
        col("timestamp").alias("arrival_ts"),
        col("value")
        .cast("string")
        .alias("payload", metadata={DECLARED_SCHEMA: payload_schema.json()}),
    ).createOrReplaceTempView(view)


def declared_payload_schema(spark: SparkSession, table: str) -> StructType | None:
    """Return the declared payload schema of a raw record table, or None for an event table."""
    for field in spark.readStream.table(table).schema:
        if DECLARED_SCHEMA in field.metadata:
            return StructType.fromJson(json.loads(field.metadata[DECLARED_SCHEMA]))
    return None


def read_catalog_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read the table, lowercasing top-level column names."""
    spark.catalog.refreshTable(table)
    return lower_case_columns(spark.table(table))


def stream_by_name(spark: SparkSession, table: str, **options: str) -> DataFrame:
    """Read the table as a stream, lowercasing top-level column names. ``options`` are passed to the source."""
    return lower_case_columns(spark.readStream.options(**options).table(table))


def _create_table_if_missing(
    spark: SparkSession, table: str, location: str, schema: StructType, file_format: str
) -> None:
    """Create the table and its database if they do not exist. An existing table is left unchanged."""
    database = table.rpartition(".")[0]
    if database:
        create_database(spark, database)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(
            table, path=Folder(spark, location).path, source=file_format, schema=schema
        )
