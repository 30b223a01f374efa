"""Decode raw records with a JSON ``payload`` into typed, nested rows, without a shuffle.

Nearly all payloads match their schema and are parsed once, in the JVM, directly into a struct. The rest fall back to a
strict Python parser with no limit on nesting depth or digits, which reports the errors or recovers the valid fields.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions import payloads
from millrace.functions.conform import OK, judge, parse_with_udf
from millrace.functions.paths import leaves
from millrace.operators.flatten import lower_case_columns
from millrace.schema import STRING, struct

# For these types, Spark's parser never accepts a value that the strict parser rejects.
_NATIVELY_VALIDATED_TYPES = (StringType, BooleanType, LongType, FloatType, DoubleType)


def decode(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse and validate each record's payload against a declared schema, adding three columns.

    ``verdict`` is 'blank', 'malformed' (not exactly one standard JSON value), 'not_object', 'wrong_type' or 'ok'.
    ``bad_fields`` lists the paths that caused 'wrong_type'. ``decoded`` is the parsed struct, set only for 'ok'.

    Keys are case-sensitive, duplicate keys keep their last value, and undeclared keys are ignored. A string field
    accepts a non-string value as minified JSON text, preserving key order and the original number literals.
    """
    verdict = when(isnotnull("_fitted"), OK).otherwise(col("_read.verdict"))
    decoded = coalesce("_fitted", when(verdict == OK, col("_read.decoded")))
    new_columns = {
        "verdict": verdict,
        "bad_fields": col("_read.bad_fields"),
        "decoded": decoded,
    }
    return _add_columns_with_pushdown_barrier(
        _parse_payloads(records, schema), records.columns, **new_columns
    )


def decode_leniently(records: DataFrame, schema: StructType) -> DataFrame:
    """Keep records whose payload is a single JSON object and add it as ``decoded``, with type mismatches as null."""
    decoded = coalesce("_fitted", "_read.decoded")
    return _add_columns_with_pushdown_barrier(
        _parse_payloads(records, schema), records.columns, decoded=decoded
    ).filter(isnotnull("decoded"))


def decode_strictly(records: DataFrame, schema: StructType) -> DataFrame:
    """Return the result of :func:`decode` using only the strict parser. Slow, but independent of Spark's parser."""
    parsed_df = records.withColumn(
        "_read", _strict_parse_column(lit(True), schema)
    ).select(*records.columns, "_read.*")
    decoded = when(col("verdict") == OK, col("decoded"))
    return _add_columns_with_pushdown_barrier(
        parsed_df,
        records.columns,
        verdict=parsed_df.verdict,
        bad_fields=parsed_df.bad_fields,
        decoded=decoded,
    )


def validate_json_objects(records: DataFrame) -> DataFrame:
    """Validate payloads like :func:`decode`, with no schema or ``decoded`` column: any single JSON object is 'ok'."""
    return decode(records, StructType()).drop("decoded")


def build_validation_schema(schema: StructType) -> StructType:
    """Prune a schema so that :func:`decode` returns the same ``verdict`` and ``bad_fields`` at a much lower cost.

    String fields accept any value, so they are dropped. Pruning also sends fewer payloads to the strict parser, so the
    schema is returned unchanged if it contains a type that the two parsers may validate differently.
    """
    if not all(
        isinstance(data_type, _NATIVELY_VALIDATED_TYPES)
        for _, data_type in leaves(schema)
    ):
        return schema
    types = {
        f.name: (
            build_validation_schema(f.dataType)
            if isinstance(f.dataType, StructType)
            else f.dataType
        )
        for f in schema
    }
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in types.items()
            if data_type != STRING
        ]
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("verdict") == OK)


def select_decoded_events(validated_df: DataFrame) -> DataFrame:
    """Return the accepted events as nested rows, with column names lower-cased to match the catalog."""
    return lower_case_columns(filter_accepted(validated_df).select("decoded.*"))


def keep_rejected_payloads(validated_df: DataFrame) -> DataFrame:
    """Set ``payload`` to null for accepted records, which halves the size of a batch before caching."""
    return validated_df.withColumn(
        "payload", when(col("verdict") != OK, col("payload"))
    )


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their original columns and the rejection reason."""
    return validated_df.filter(col("verdict") != OK).drop("decoded")


def _parse_payloads(records: DataFrame, schema: StructType) -> DataFrame:
    """Add Spark's parse result as ``_fitted`` and, where that is null, the strict parser's result as ``_read``."""
    payload = col("payload")
    safe_payload = when(~payloads.may_lose_precision(payload, schema), payload)
    wrapped_df = records.withColumn(
        "_framed", payloads.parse_wrapped(safe_payload, schema)
    )
    parsed_df = wrapped_df.withColumn(
        "_fitted", payloads.unwrap_parsed(col("_framed"), schema)
    )
    return parsed_df.withColumn(
        "_read", _strict_parse_column(isnull("_fitted"), schema)
    )


def _strict_parse_column(should_parse: Column, schema: StructType) -> Column:
    payload = when(should_parse, coalesce("payload", lit("")))
    result_schema = struct(verdict=STRING, bad_fields=STRING, decoded=schema)
    return parse_with_udf(payload, result_schema, partial(judge, schema=schema))


def _add_columns_with_pushdown_barrier(
    df: DataFrame, passthrough_columns: list[str], **columns: Column
) -> DataFrame:
    """Add columns through a single-row generator to block predicate pushdown.

    Catalyst pushes a downstream filter below a plain projection by inlining its expressions, which here would parse
    every payload several times. It cannot push the filter below a generator.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_columns, inline(array(row)))
