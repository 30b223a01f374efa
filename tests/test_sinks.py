import csv
import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from millrace.sinks.files import FileSink
from millrace.sinks.formats import CSV, JSON, PARQUET
from millrace.storage import Folder
from tests.builders import data_files
from tests.compare import assert_rows
from tests.crashes import crash_before_move
from tests.odd_rows import EDGE_CASE_STRINGS

parametrize_file_formats = pytest.mark.parametrize(
    "file_format", [CSV, JSON, PARQUET], ids=lambda file_format: file_format.name
)


@parametrize_file_formats
def test_strings_round_trip_unchanged(spark, tmp_path, file_format):
    texts = [
        *EDGE_CASE_STRINGS,
        *map("".join, itertools.product('",\\\n\r #\0', repeat=3)),
    ]
    rows = [(text, number, text) for number, text in enumerate(texts)] + [
        (None, None, None)
    ]
    schema = "first string, number int, last string"
    sink = FileSink(spark, tmp_path, file_format)
    sink.append(spark.createDataFrame(rows, schema), 0)
    assert_rows(sink.read(schema), rows)


def test_csv_uses_standard_quoting_and_serializes_nested_values_as_json(
    spark, tmp_path
):
    df = spark.createDataFrame(
        [('a "b",\n\\', [1, 2])], "`x.y` string, `x.z` array<int>"
    )
    FileSink(spark, tmp_path, CSV).append(df, 0)
    (path,) = data_files(tmp_path)
    with path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file, strict=True)) == [
            ["x.y", "x.z"],
            ['a "b",\n\\', "[1,2]"],
        ]


@parametrize_file_formats
def test_empty_partitions_and_batches_write_no_data_files(spark, tmp_path, file_format):
    sink = FileSink(spark, tmp_path / "out", file_format)
    assert sink.read("id bigint").isEmpty()
    sink.append(spark.range(8, numPartitions=4).filter("id > 100"), 0)
    assert data_files(tmp_path) == [] and sink.read("id bigint").isEmpty()
    sink.append(spark.range(8, numPartitions=4).filter("id > 5"), 1)
    assert len(data_files(tmp_path)) == 1


@pytest.mark.parametrize(
    ("matching", "after"), [("_receipts", 0), ("part-", 0), ("part-", 3)]
)
def test_batch_replayed_after_crash_is_written_exactly_once(
    spark, tmp_path, matching, after
):
    df = spark.range(12, numPartitions=3).withColumn("side", col("id") % 2)
    with crash_before_move(matching, after):
        FileSink(spark, tmp_path, JSON, ["side"]).append(df, 0)
    for _ in range(2):
        FileSink(spark, tmp_path, JSON, ["side"]).append(df.repartition(5), 0)
    assert_rows(
        spark.read.json(str(tmp_path)), [(number, number % 2) for number in range(12)]
    )


def test_batch_ids_are_scoped_per_writer(spark, tmp_path):
    for writer in ("one", "two", "one"):
        FileSink(spark, tmp_path, JSON, writer=writer).append(spark.range(1), 0)
    assert spark.read.json(str(tmp_path)).count() == 2


def test_folder_does_not_overwrite_or_delete_preexisting_files(spark, tmp_path):
    Folder(spark, tmp_path).write_note("note", {"é": 1})
    folder = Folder(spark, tmp_path)
    with pytest.raises(FileExistsError):
        folder.write_note("note", 2)
    folder.discard("note")
    folder.discard("")
    assert folder.read_note("note") == {"é": 1}
