"""Helpers for measuring how much data a job reads, caches, shuffles and spools."""

from contextlib import contextmanager, suppress
from hashlib import shake_128
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from millrace.session import cached
from millrace.storage import Folder
from tests.builders import record


def build_sized_record(seq_no, size_bytes, shard=0):
    """Build a record with a synthetic payload of about ``size_bytes`` bytes and a compression ratio of at most 2:1."""
    event_id = shake_128(str(seq_no).encode()).hexdigest(size_bytes // 2)
    return record(seq_no, {"eventType": "playback", "eventId": event_id}, shard)


def count_input_rows(query):
    """Wait for the query to terminate and return its total input row count. Rows are counted once per scan."""
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


@contextmanager
def cached_rows_per_task(module):
    """Capture the row count of each non-empty partition that ``module`` caches within the ``with`` block."""
    row_counts = []

    @contextmanager
    def cache_and_count(df):
        with cached(df):
            row_counts.extend(
                row["count"]
                for row in df.groupBy(spark_partition_id()).count().collect()
            )
            yield df

    with patch.object(module, "cached", cache_and_count):
        yield row_counts


@contextmanager
def shuffled_bytes(spark):
    """Capture the sizes of the shuffle files that a local session writes within the ``with`` block."""
    local_dirs = list(
        spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    )
    sizes = []

    def get_shuffle_file_sizes():
        sizes_by_path = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes_by_path[path] = path.stat().st_size
        return sizes_by_path

    existing_files = get_shuffle_file_sizes()
    yield sizes
    sizes.extend(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


@contextmanager
def spooled_records():
    """Capture the sequence numbers of the records that jobs spool within the ``with`` block."""
    original_discard, seq_nos = Folder.discard, []

    def capture_and_discard(folder, name):
        if name.startswith("spool/"):
            for path in Path(folder.path.removeprefix("file:"), name).rglob(
                "*.parquet"
            ):
                seq_nos.extend(
                    pq.ParquetFile(path).read(["seq_no"])["seq_no"].to_pylist()
                )
        original_discard(folder, name)

    with patch.object(Folder, "discard", capture_and_discard):
        yield seq_nos
