"""Validate ingestion output with row-level reconciliation and file statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    octet_length,
    sha2,
    substring_index,
    when,
)

from millrace.functions.clock import HOUR_S, period_start
from millrace.functions.paths import quoted


def reconcile(
    expected: DataFrame, landed: DataFrame, by: str = "eventtype"
) -> DataFrame:
    """Compare two tables with the same columns row by row, and count the differences for each value of ``by``.

    Duplicates are counted individually, so a batch written twice is ``surplus``, and a row modified in transit is both
    ``missing`` and ``surplus``. Only a hash of each row is shuffled.
    """

    def hash_rows(df: DataFrame, is_landed: bool) -> DataFrame:
        digest = expr(
            f"unhex(md5(to_json(struct({', '.join(map(quoted, expected.columns))}))))"
        )
        return df.select(by, digest.alias("digest"), lit(is_landed).alias("is_landed"))

    row_counts = (
        hash_rows(expected, is_landed=False)
        .union(hash_rows(landed, is_landed=True))
        .groupBy(by, "digest")
        .agg(
            count_if(~col("is_landed")).alias("expected"),
            count_if("is_landed").alias("landed"),
        )
    )
    matched_count = least("expected", "landed")
    return row_counts.groupBy(by).agg(
        F.sum("expected").alias("expected"),
        F.sum("landed").alias("landed"),
        F.sum(col("expected") - matched_count).alias("missing"),
        F.sum(col("landed") - matched_count).alias("surplus"),
    )


def file_report(files: DataFrame) -> DataFrame:
    """Return the number and total size of CSV files written per hour, with counts of empty and replayed files.

    A file is replayed if it has records and duplicates the content of an earlier file. ``layouts`` counts distinct
    headers; more than one indicates schema drift, which misaligns columns when they are read by position.
    """
    header = substring_index("content", "\n", 1)
    file_stats = files.select(
        period_start("written_ts", HOUR_S).alias("hour_start"),
        octet_length("content").alias("bytes"),
        md5(header).alias("layout"),
        when(col("content").rlike(r"\n[^\n]"), sha2("content", 256)).alias("digest"),
    )
    hourly_stats = file_stats.groupBy("hour_start").agg(
        count("*").alias("files"),
        F.sum("bytes").alias("bytes"),
        count_distinct("layout").alias("layouts"),
        count_if(isnull("digest")).alias("empty_files"),
    )
    first_seen = (
        file_stats.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("hour_start").alias("hour_start"))
    )
    report = hourly_stats.join(
        first_seen.groupBy("hour_start").count(), "hour_start", "left"
    ).fillna(0, "count")
    return report.withColumn(
        "replayed_files", col("files") - col("empty_files") - col("count")
    ).drop("count")
