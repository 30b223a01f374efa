"""Spark session setup and shared storage for intermediate data."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from millrace.storage import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# For jobs that process full events. Whole-stage codegen over 64 columns generates methods too large to JIT-compile,
# so they run interpreted. Batches are also cached too briefly for compression to be worthwhile.
WIDE_ROW_CONF = {
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# For jobs that aggregate samples, which compress so well that the smallest default split holds over a million rows.
SMALL_SPLIT_CONF = {"spark.sql.files.openCostInBytes": "256k"}

# For jobs that cache data derived from payloads. JSON expands to about ten times its stored size, so the largest
# default split exceeds a gigabyte. Small files are still packed 32 per task, and a small batch stays in one split.
PAYLOAD_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.minPartitionNum": "1",
}

# Shuffle files are unused once a result is materialized, so delete them without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Each Arrow batch sent to Python has several off-heap copies, so reduce the batch size from the 64 MB default.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

MAX_CONCURRENT_ACTIONS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a UTC session. Master, memory and the checkpoint directory come from ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every column expression takes longer than analysing the plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Open a source with ``read_fn``, applying ``settings`` only to that source's scans for its lifetime.

    A file stream splits each batch using the config of the session that opened it, so it is opened in a cloned session.
    It is returned through a global temp view so that its query still belongs to ``spark`` and reports to that
    session's listeners.
    """
    if not settings:
        return read_fn(spark)
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    view_name = f"scan_{uuid4().hex}"
    read_fn(cloned_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which holds intermediate data.

    Only local sessions fall back to a temporary directory, since other cluster nodes could not access it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="millrace-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def truncate_lineage(frame: DataFrame) -> DataFrame:
    """Eagerly materialize ``frame`` as Parquet in the shared directory, where it survives executor loss.

    Reading it back gives the optimiser accurate size statistics. ``checkpoint()`` would propagate the size estimate
    instead, which quickly grows to millions of digits in iterative joins.
    """
    return _materialize_to_parquet(frame, work_folder(frame.sparkSession, "stage"))


class Scratch:
    """Context manager that materializes DataFrames like :func:`truncate_lineage` and deletes their files on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, shared_folder(spark))
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        for materialized_df in list(self._names):
            self.release(materialized_df)

    def store(self, frame: DataFrame) -> DataFrame:
        dir_name = self._folder.new_name("scratch")
        materialized_df = _materialize_to_parquet(frame, self._folder / dir_name)
        self._names[materialized_df] = dir_name
        return materialized_df

    def release(self, materialized_df: DataFrame) -> None:
        """Delete a materialized DataFrame's files without waiting for the context to exit."""
        self._folder.discard(self._names.pop(materialized_df))


def _materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    with session_settings(frame.sparkSession, SHUFFLE_CLEANUP_CONF | ARROW_BATCH_CONF):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block for reuse across actions. Lost cache blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item in a thread pool. Intended for actions too small to saturate the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
