"""Match top-level JSON keys to a declared schema case-insensitively."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, json_object_keys, lit, when
from pyspark.sql.types import StructType

from millrace.functions.conform import parse_with_udf
from millrace.functions.json_text import JsonParser, dump
from millrace.functions.payloads import ascii_lower
from millrace.operators.decode import decode
from millrace.operators.flatten import require_distinct_names
from millrace.schema import INT, STRING, struct


def respell_keys(records: DataFrame, schema: StructType) -> DataFrame:
    """Rewrite payloads so that top-level keys differing from the schema only in ASCII case can be decoded.

    Their values are copied to the declared field name. An exact match takes precedence, followed by the variant that
    sorts first. The added ``respelled`` column counts the case-mismatched keys; most payloads have none and pass
    through unchanged without leaving the JVM.
    """
    require_distinct_names(schema.names)
    declared_names = {name.lower(): name for name in schema.names}

    def has_case_mismatch(key: Column) -> Column:
        return ~key.isin(schema.names) & ascii_lower(key).isin(*declared_names)

    def normalize_keys(parser: JsonParser, payload: str) -> tuple[str, int]:
        root = parser.object_in(payload) or {}
        canonical_names = {
            key: declared_names.get(key.encode(errors="replace").lower().decode(), key)
            for key in root
        }
        mismatched_keys = sorted(key for key in root if canonical_names[key] != key)
        for key in mismatched_keys:
            root.setdefault(canonical_names[key], root[key])
        return dump(root) if mismatched_keys else payload, len(mismatched_keys)

    needs_udf = coalesce(
        exists(json_object_keys("payload"), has_case_mismatch), lit(True)
    )
    result = parse_with_udf(
        when(needs_udf, col("payload")),
        struct(payload=STRING, respelled=INT),
        normalize_keys,
    )
    updates = {
        "payload": coalesce("_new.payload", "payload"),
        "respelled": coalesce("_new.respelled", lit(0)),
    }
    return records.withColumn("_new", result).withColumns(updates).drop("_new")


def decode_in_any_case(records: DataFrame, schema: StructType) -> DataFrame:
    """Apply :func:`respell_keys` and then :func:`decode`, preserving the original ``payload``."""
    validated_df = decode(
        respell_keys(records.withColumn("_sent", col("payload")), schema), schema
    )
    return validated_df.withColumn("payload", col("_sent")).drop("_sent", "respelled")
