"""Point-in-interval range join on timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, pmod, sequence

from millrace.functions.clock import period_index

BUCKET_SECONDS = 600
NUM_BUCKETS = 1024


def join_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    ts: str = "ts",
    start: str = "start_ts",
    end: str = "end_ts",
) -> DataFrame:
    """Inner-join points to intervals on ``key`` where ``start <= ts < end``.

    Joining on the key alone would send all points of a hot key to one task and compare each with all its intervals,
    so a time bucket is added to the join key. Bucket ids wrap around, so even an extremely long interval is replicated
    at most ``NUM_BUCKETS`` times; the exact range predicate removes the resulting false positives.
    """
    first_bucket = period_index(start, BUCKET_SECONDS)
    last_bucket = period_index(end, BUCKET_SECONDS)
    buckets = explode(
        sequence(first_bucket, least(last_bucket, first_bucket + NUM_BUCKETS - 1))
    )
    bucketed_intervals = intervals.filter(col(start) < col(end)).withColumn(
        "_slot", buckets
    )
    bucketed_intervals = bucketed_intervals.withColumn(
        "_slot", pmod("_slot", lit(NUM_BUCKETS))
    )
    bucketed_points = points.withColumn(
        "_slot", pmod(period_index(ts, BUCKET_SECONDS), lit(NUM_BUCKETS))
    )
    in_range = (col(ts) >= col(start)) & (col(ts) < col(end))
    return (
        bucketed_points.join(bucketed_intervals, [key, "_slot"])
        .filter(in_range)
        .drop("_slot")
    )
