"""Builders for test rows, tables and streaming sources."""

import json
import os
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.schema import TABLE_SCHEMAS
from millrace.sources.catalog import register_parquet_table
from millrace.streaming.job import EARLIEST, JobSettings

START = datetime(2024, 2, 29, 12, tzinfo=timezone.utc)
START_MS = int(START.timestamp()) * 1000


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def record(seq_no, payload="{}", shard=0, key="device", second=0):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return {
        "seq_no": seq_no,
        "shard": shard,
        "partition_key": key,
        "arrival_ts": timestamp_at(second),
        "payload": text,
    }


def make_records(payloads, first=0):
    return [record(seq_no, payload) for seq_no, payload in enumerate(payloads, first)]


def sample(namespace, dims, metric, second, value):
    ts = timestamp_at(second)
    return {
        "ts": ts,
        "namespace": namespace,
        "metric": metric,
        "dims": dims,
        "value": value,
        "received_ts": ts,
    }


def stream_sample(name, metric, second, value, **dims):
    return sample("stream", {"name": name, **dims}, metric, second, value)


def job_sample(name, metric, second, value, **dims):
    return sample(
        "job",
        {"name": name, "run_id": "ALL", "type": "gauge", **dims},
        metric,
        second,
        value,
    )


def deployment(stream_name, job_name, workers=10, shards=36, script="flatten"):
    config = {"script": script, "workers": workers, "shards": shards}
    return {
        "stream_name": stream_name,
        "job_name": job_name,
        **config,
        "created_ts": START,
    }


def load_run(stream_name, rate, start, end, producer=1, status="SUCCESS"):
    times = {
        "start_ts": timestamp_at(start),
        "end_ts": timestamp_at(end),
        "duration_s": 120,
    }
    return {
        "producer": producer,
        "stream_name": stream_name,
        "region": "here",
        "rate": rate,
        "status": status,
        **times,
    }


def batch_report(
    job_name, run_id, batch_id, second, start_offset, end_offset, total_ms=1000
):
    offsets = {
        "start_offset": start_offset,
        "end_offset": end_offset,
        "input_rows": end_offset - start_offset,
    }
    batch_key = {"job_name": job_name, "run_id": run_id, "batch_id": batch_id}
    return {
        **batch_key,
        "started_ts": timestamp_at(second),
        **offsets,
        "timing": {"total_ms": total_ms},
    }


def landed_file(path, content):
    return {"file_path": path, "written_ts": START, "content": content}


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder, **tables):
    """Write all of the service's tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


class FakeStreamSource:
    """A catalog table that gains one file per :meth:`send` call and provides job settings for reading it."""

    def __init__(self, spark, folder, name):
        self._name = name
        self._folder = Path(folder)
        self._files = 0
        self._opened = time.time()
        self.location = self._folder / "input"
        self.output = self._folder / "output"
        self.table = f"feed_{uuid4().hex}"
        self.location.mkdir(parents=True)
        register_parquet_table(spark, self.table, self.location, name)

    def send(self, rows):
        self._files += 1
        temp_path = self.location / f".{self._files}"
        pq.write_table(arrow_table(self._name, rows), temp_path)
        os.utime(temp_path, (self._opened + self._files,) * 2)
        temp_path.rename(self.location / f"{self._files}.parquet")

    def settings(self, **overrides):
        paths = {
            "output": str(self.output),
            "checkpoint": str(self._folder / "checkpoint"),
        }
        defaults = {"start": EARLIEST, "once": True, "max_files_per_batch": 1}
        return JobSettings(
            **{
                "name": "test-job",
                "table": self.table,
                **paths,
                **defaults,
                **overrides,
            }
        )


def data_files(folder):
    """Return the sorted data files under ``folder``, excluding staged files."""
    visible_files = (
        path for path in Path(folder).rglob("part-*") if "_staging" not in path.parts
    )
    return sorted(visible_files)
