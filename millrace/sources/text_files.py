"""Read small text files whole, so that each can be parsed according to its own header or format."""

from pyspark.sql import DataFrame, SparkSession


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` recursively into one row per file, with ``file_path``, ``written_ts`` and ``content``."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.selectExpr(
        "_metadata.file_path",
        "_metadata.file_modification_time AS written_ts",
        "value AS content",
    )
