"""CSV compaction tests. All CSV files, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest

from millrace.archive import compact_csv
from millrace.schema import BIGINT, FLOAT, STRING, struct
from millrace.sources.text_files import read_text_files
from tests.compare import assert_rows

SCHEMA = struct(id=STRING, inner=struct(Count=BIGINT, level=FLOAT))


def test_compacts_csv_directory_into_single_file(spark, tmp_path):
    for index in range(20):
        partition_dir = tmp_path / "landed" / f"hour={index % 3}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{index}.csv").write_text(f"id\n{index % 10}\n")
    events = compact_csv(
        read_text_files(spark, str(tmp_path / "landed")), str(tmp_path / "out"), SCHEMA
    )
    assert_rows(events.select("id"), [(str(index),) for index in range(10)])
    assert len(events.inputFiles()) == 1
