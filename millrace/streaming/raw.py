"""Streaming jobs that consume raw records without validating their payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.analysis.shards import shard_totals
from millrace.schema import INT, TABLE_SCHEMAS, struct
from millrace.sinks.files import FileSink
from millrace.sinks.formats import PARQUET
from millrace.storage import Folder
from millrace.streaming.job import JobSettings, StreamJob

RECORDS = "records"
LEDGER = "ledger"


def start_raw_copy(spark: SparkSession, settings: JobSettings) -> StreamingQuery:
    """Append every record unchanged to ``records``, adding ``run_no`` to identify the job run that wrote it."""
    job = StreamJob(spark, settings)
    sink = job.sink(RECORDS, PARQUET)
    checkpoint = Folder(spark, settings.checkpoint)
    run_no = len(checkpoint.children("runs")) + 1
    checkpoint.write_note(f"runs/{run_no}", settings.name)
    return job.start(
        lambda batch_df, batch_id: sink.append(
            batch_df.withColumn("run_no", lit(run_no)), batch_id
        )
    )


def read_raw_copy(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = StructType([*TABLE_SCHEMAS["stream_records"], *struct(run_no=INT)])
    return FileSink(spark, f"{output_dir}/{RECORDS}", PARQUET).read(schema)


def start_shard_ledger(spark: SparkSession, settings: JobSettings) -> StreamingQuery:
    """Append each batch's per-shard totals and sequence number ranges to ``ledger``."""
    job = StreamJob(spark, settings)
    sink = job.sink(LEDGER, PARQUET)

    def write_shard_totals(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(
            shard_totals(batch_df).withColumn("batch_id", lit(batch_id).cast("bigint")),
            batch_id,
        )

    return job.start(write_shard_totals)


def read_shard_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarize the ledger per shard: totals, sequence number range, batch count and largest batch size."""
    schema = "shard int, records bigint, payload_bytes bigint, first_seq_no bigint, last_seq_no bigint, batch_id bigint"
    ledger_df = FileSink(spark, f"{output_dir}/{LEDGER}", PARQUET).read(schema)
    return ledger_df.groupBy("shard").agg(
        F.sum("records").alias("records"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.min("first_seq_no").alias("first_seq_no"),
        F.max("last_seq_no").alias("last_seq_no"),
        count("*").alias("batches"),
        F.max("records").alias("largest_batch"),
    )
