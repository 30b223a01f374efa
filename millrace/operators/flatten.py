"""Flatten nested structs into top-level columns."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from millrace.functions.paths import leaves, quoted


def flatten(frame: DataFrame, separator: str = ".") -> DataFrame:
    """Select one column per leaf field, depth-first in schema order, named by its full path.

    This is a single projection and supports batch and streaming input. Rows and leaf types are preserved, a null struct
    yields null leaves, and all-null columns are kept, so every batch has the same columns.
    """
    names = flat_schema(frame.schema, separator).names
    return frame.selectExpr(
        *(
            f"{leaf.sql} AS {quoted(name)}"
            for leaf, name in zip(leaves(frame.schema), names)
        )
    )


def flat_schema(schema: StructType, separator: str = ".") -> StructType:
    """Return the output schema of :func:`flatten`. Raise ``ValueError`` if flattened names collide."""
    flattened = StructType(
        [
            StructField(separator.join(leaf.path), leaf.data_type)
            for leaf in leaves(schema)
        ]
    )
    require_distinct_names(flattened.names)
    return flattened


def lower_case_columns(frame: DataFrame) -> DataFrame:
    """Lower-case top-level column names, as catalogs do. Call after decoding, since JSON keys are case-sensitive."""
    require_distinct_names(frame.columns)
    return frame.toDF(*(name.lower() for name in frame.columns))


def flatten_for_table(frame: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten to lower-case column names that need no quoting in SQL, such as ``header_devicebrand``."""
    return lower_case_columns(flatten(frame, separator))


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` on duplicate names, ignoring case because Spark and most catalogs are case-insensitive."""
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise ValueError(
            f"column names collide, ignoring case: {', '.join(duplicates)}"
        )
