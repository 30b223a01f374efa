from pathlib import Path
from unittest.mock import Mock

import pytest

from millrace.session import (
    CHECKPOINT_DIR,
    Scratch,
    cached,
    truncate_lineage,
    session_settings,
    shared_folder,
    work_folder,
)


def create_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR)
    assert work_folder(spark, "job").startswith(checkpoint_dir)
    assert work_folder(spark, "job") != work_folder(spark, "job")
    assert checkpoint_dir in truncate_lineage(spark.range(3)).inputFiles()[0]


def test_cluster_checkpoint_dir_is_not_overridden():
    session = create_session("yarn", "hdfs:///shared/")
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_only_local_sessions_fall_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert shared_folder(create_session("local[2]")).startswith(str(tmp_path))
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(create_session("yarn"))


def test_settings_are_restored_and_cache_is_unpersisted_on_failure(spark):
    df = spark.range(3)
    overrides = {"spark.sql.shuffle.partitions": "3", "millrace.test.flag": "on"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides), cached(
        df
    ):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
    assert not df.is_cached


def test_scratch_deletes_only_its_own_stages_on_exit(spark):
    checkpointed_df = truncate_lineage(spark.range(3))
    existing_paths = set(Path(shared_folder(spark)).iterdir())
    with Scratch(spark) as scratch:
        first_df = scratch.store(checkpointed_df)
        second_df = scratch.store(first_df)
        scratch.release(first_df)
        assert second_df.count() == 3
    assert (
        set(Path(shared_folder(spark)).iterdir()) == existing_paths
        and checkpointed_df.count() == 3
    )
