"""Preview a stream's schema and sample rows."""

import sys
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from millrace.analysis.payloads import path_profile
from millrace.operators.decode import filter_accepted, decode
from millrace.operators.flatten import lower_case_columns

PREVIEW_ROWS = 3
PREVIEW_PATHS = 200
CANDIDATES_PER_ROW = 100


def first_events(
    records: DataFrame, schema: StructType, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic sample: the valid events with the lowest ``seq_no``.

    The earliest records almost always contain enough valid events, so try those before falling back to a full decode.
    """

    def get_first_valid_events(candidates: DataFrame) -> DataFrame:
        events = filter_accepted(decode(candidates, schema)).select(
            "seq_no", "decoded.*"
        )
        return lower_case_columns(events).orderBy("seq_no").limit(num_rows)

    head = (
        records.select("seq_no").orderBy("seq_no").limit(num_rows * CANDIDATES_PER_ROW)
    )
    head_events = get_first_valid_events(
        records.filter(col("seq_no") <= head.agg(F.max("seq_no")).first()[0])
    )
    return (
        head_events
        if head_events.count() == num_rows
        else get_first_valid_events(records)
    )


def show_schema(title: str, schema: StructType) -> None:
    """Print a schema to stderr, keeping stdout free for results."""
    print(title, schema.treeString(), sep="\n", file=sys.stderr)


def show_batch(title: str, events: DataFrame, records: DataFrame | None = None) -> None:
    """Print the schema and sample rows of ``events``, plus the most frequent JSON paths in ``records`` if given."""
    show_schema(f"{title}: declared schema", events.schema)
    with redirect_stdout(sys.stderr):
        events.show(PREVIEW_ROWS)
    if records is not None:
        top_paths = (
            path_profile(records).orderBy(desc("records"), "path").take(PREVIEW_PATHS)
        )
        lines = sorted(f" |-- {row.path}: {row.merged_type}" for row in top_paths)
        print(f"{title}: inferred schema", *lines, sep="\n", file=sys.stderr)
