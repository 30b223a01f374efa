"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from millrace.storage import Folder


@contextmanager
def crash_before_move(matching, after=0):
    """Allow ``after`` file moves to paths containing ``matching``, then fail the next and expect the block to raise.

    Data files, receipts, manifests and metadata notes are all published by a move, so this covers every commit step.
    """
    original_move, matched_targets = Folder.move, []

    def move_or_crash(folder, source, target):
        if matching in folder / target:
            matched_targets.append(target)
            if len(matched_targets) > after:
                raise RuntimeError("simulated crash")
        original_move(folder, source, target)

    with patch.object(Folder, "move", move_or_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def delete_last_commit(settings):
    """Delete the checkpoint's last commit to simulate a crash after a batch is written but before Spark commits it."""
    delete_last_log_entry(Path(settings.checkpoint, "query", "commits"))


def delete_last_log_entry(log_dir):
    last_batch_id = max(
        int(path.name) for path in log_dir.iterdir() if path.name.isdigit()
    )
    (log_dir / str(last_batch_id)).unlink()
    (log_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by dropping all cached blocks and shuffle output after each write.

    Asserts that at least one write occurred.
    """
    jsc, written_paths = spark.sparkContext._jsc, []
    env = jsc.sc().env()

    def with_executor_loss(write):
        def wrapper(writer, path, **options):
            write(writer, path, **options)
            written_paths.append(path)
            env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
            for rdd_id in list(jsc.getPersistentRDDs().keySet()):
                env.blockManager().master().removeRdd(rdd_id, True)

        return wrapper

    patched_methods = {
        name: with_executor_loss(getattr(DataFrameWriter, name))
        for name in ("save", "parquet")
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        yield
    assert written_paths
