"""File sink that appends each batch exactly once to a directory of plain data files."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from millrace.sinks.formats import Format
from millrace.storage import Folder

# Multi-line CSV is not splittable, so keep each file small enough for a single task to read quickly.
MAX_RECORDS_PER_FILE = 1_000_000

# On an object store a move is a server-side copy, so moves are I/O-bound and benefit from running in parallel.
PARALLEL_MOVES = 16


class FileSink:
    """Appends batches to ``path``, using ``key=value`` partition directories if partition keys are given.

    Each batch is written to a staging directory, recorded with a commit marker, and then published by moving its files
    into place. If a batch is replayed after a crash and its marker exists, only the remaining moves are performed.
    Readers therefore see each row exactly once, and one job can keep multiple sinks consistent.

    ``writer`` namespaces the batch IDs of different jobs, or of a job restarted after losing its checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: Format,
        partition_keys: Sequence[str] = (),
        writer: str = "0",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format
        self._keys = tuple(partition_keys)
        self._receipts = f"_receipts/{writer}"

    @property
    def is_partitioned(self) -> bool:
        return bool(self._keys)

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch idempotently. An empty batch adds no data files.

        Batch IDs must increase monotonically, so the writer's latest commit marker covers all earlier batches.
        Return True if ``df`` was evaluated, or False if the batch was already committed.
        """
        last_committed_id = self._folder.newest(self._receipts)
        if batch_id < last_committed_id:
            return False
        if batch_id == last_committed_id:
            staging_dir = self._folder.read_note(f"{self._receipts}/{batch_id}")
        else:
            staging_dir = self._stage(df)
            self._folder.write_note(f"{self._receipts}/{batch_id}", staging_dir)
            self._folder.discard(f"{self._receipts}/{last_committed_id}")
        self._publish(f"{staging_dir}/_staged=1")
        self._folder.discard(staging_dir)
        return batch_id > last_committed_id

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all rows appended so far. ``schema`` must include the partition keys."""
        if not self._folder.exists():
            return self._spark.createDataFrame([], schema)
        return self._format.reader(self._spark, schema).load(self._folder.path)

    def _stage(self, df: DataFrame) -> str:
        # Partition by a constant column: an unpartitioned write creates a file even when its first task is empty.
        staging_dir = self._folder.new_name("_staging")
        writer = self._format.writer(df.withColumn("_staged", lit(1))).partitionBy(
            "_staged", *self._keys
        )
        writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).save(
            self._folder / staging_dir
        )
        return staging_dir

    def _publish(self, source_dir: str) -> None:
        files = list(self._folder.data_files(source_dir))
        with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    self._folder.move, (f"{source_dir}/{file}" for file in files), files
                )
            )
