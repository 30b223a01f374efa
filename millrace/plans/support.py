"""Shared helpers for the built-in queries."""

from collections.abc import Callable
from hashlib import sha256
from inspect import isfunction
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FloatType

from millrace.functions.paths import quoted
from millrace.session import shared_folder, work_folder
from millrace.sources.catalog import create_database, register_parquet_table
from millrace.sources.tables import stream_location
from millrace.streaming.job import EARLIEST, JobSettings

DATABASE = "millrace"

# Leaf fields that get their own column in an event listing.
LISTED_LEAVES = (
    "eventid",
    "eventtype",
    "udid",
    "timestamp",
    "event_mediaposition",
    "event_value",
    "event_wifisignal",
)


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def prepare_replay(
    spark: SparkSession, data_dir: str, source: str, job_name: str, **overrides: Any
) -> JobSettings:
    """Register a stored table in the catalog and return settings for a streaming job that replays it once.

    The job starts from the earliest offset, so it sees the same input as if it had run since before the first record.
    """
    location = stream_location(data_dir, source)
    table = f"{DATABASE}.{source}_{sha256(location.encode()).hexdigest()[:12]}"
    ensure_database(spark)
    register_parquet_table(spark, table, location, source)
    job_dir = work_folder(spark, job_name)
    return JobSettings(
        job_name,
        table,
        f"{job_dir}/output",
        f"{job_dir}/checkpoint",
        EARLIEST,
        once=True,
        **overrides,
    )


def ensure_database(spark: SparkSession) -> None:
    create_database(spark, DATABASE, f"{shared_folder(spark)}/{DATABASE}.db")


def build_event_listing(flat_events: DataFrame) -> DataFrame:
    """Project flattened events to eight columns: identifiers, floats, and the rest concatenated as ``other_leaves``."""
    fields = {
        field.name.lower().replace(".", "_"): field for field in flat_events.schema
    }
    listed_exprs = []
    for name in LISTED_LEAVES:
        field = fields.pop(name)
        expr = (
            f"double({quoted(field.name)})"
            if isinstance(field.dataType, FloatType)
            else quoted(field.name)
        )
        listed_exprs.append(f"{expr} AS {name}")
    other_exprs = ", ".join(
        f"coalesce(string({quoted(field.name)}), '<null>')" for field in fields.values()
    )
    return flat_events.selectExpr(
        *listed_exprs, f"concat_ws('|', {other_exprs}) AS other_leaves"
    )
