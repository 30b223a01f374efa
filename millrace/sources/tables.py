"""Read the service's Parquet tables, each stored as ``<base_path>/<name>.parquet``: a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")


def read_tables(spark: SparkSession, base_path: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_path, name) for name in names]


def stream_location(base_path: str, name: str) -> str:
    """Return a glob for streaming the table. File stream sources reject a single file's path but accept a glob."""
    return f"{base_path}/{{{name}.parquet}}"
