"""Deduplicate events that producers resend after a missed acknowledgement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.flatten import flatten_for_table
from millrace.session import cached, session_settings
from millrace.sinks.formats import PARQUET
from millrace.streaming.job import EVENTS, JobSettings, StreamJob

UNIDENTIFIED = "unidentified"

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_dedup(
    spark: SparkSession, settings: JobSettings, key: str = "eventid"
) -> StreamingQuery:
    """Append each event's first occurrence, flattened, to ``events``, and rows with a null ``key`` to ``unidentified``.

    Duplicates can arrive arbitrarily late, so no watermark evicts state. RocksDB stores only a count per key, so a
    batch costs one lookup per key however long the job has run. A key is new if all its occurrences so far are in the
    current batch. Both counts use partial aggregation, so a hot key is reduced before any shuffle.
    A key seen only once must be new, so only the counts of duplicate keys are passed downstream with the events.
    """
    job = StreamJob(spark, settings)
    events_sink = job.sink(EVENTS, PARQUET)
    unidentified_sink = job.sink(UNIDENTIFIED, PARQUET)

    def with_duplicate_counts(stream: DataFrame) -> DataFrame:
        flattened = flatten_for_table(stream)
        counts = (
            flattened.filter(isnotnull(key))
            .groupBy(key)
            .agg(count("*").alias("_copies"))
        )
        # Repartition the duplicate counts to keep the state's hash tables out of the tasks that sort the batch.
        duplicate_counts = counts.filter("_copies > 1").repartition(key, "_copies")
        return flattened.unionByName(duplicate_counts, allowMissingColumns=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if not events_sink.append(_select_first_occurrences(batch, key), batch_id):
                # State is committed only if the batch is evaluated, and on a replay both sinks may skip it.
                batch.count()
            unidentified_sink.append(
                batch.filter(isnull(key)).drop("_copies"), batch_id
            )

    with session_settings(spark, ROCKSDB_STATE_CONF):
        return job.start(write_batch, with_duplicate_counts, stateful=True)


def _select_first_occurrences(batch: DataFrame, key: str) -> DataFrame:
    """Return one event per new key. ``batch`` also has a row per duplicate key, with its running total in ``_copies``."""
    event = when(isnull("_copies"), struct(*batch.drop("_copies").columns))
    is_new = count_if(isnull("_copies")) == coalesce(F.max("_copies"), lit(1))
    aggregated = (
        batch.filter(isnotnull(key))
        .groupBy(key)
        .agg(first(event, True).alias("_event"), is_new.alias("_new"))
    )
    return aggregated.filter("_new").select("_event.*")
