"""Profile raw payloads and validate them against the declared schema."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from millrace.functions import json_walk
from millrace.functions.conform import OK, keys_at, parse_with_udf
from millrace.functions.payloads import ascii_lower, object_keys, parse_variant
from millrace.operators.decode import decode, filter_rejected
from millrace.operators.spread import spread
from millrace.schema import EVENT_SCHEMA, STRING
from millrace.sinks.tables import Table

ROOT_PATH = "$"
VERDICT_COLUMNS = ("verdict", "bad_fields")


def validate(
    records: DataFrame, output_path: str, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Validate each record against ``schema`` and return the verdicts.

    Writes two tables under ``output_path``: ``verdicts`` has a row for every record, and ``quarantine`` stores records
    that are not 'ok' with their original payloads, for repair and replay.
    """
    verdicts, quarantine = (
        Table(records.sparkSession, f"{output_path}/{name}")
        for name in ("verdicts", "quarantine")
    )
    with_size = spread(records, "seq_no").withColumn(
        "payload_bytes", octet_length("payload").cast("bigint")
    )
    # Embed invalid records in the verdicts table so that payloads are parsed only once, without caching.
    invalid_record = when(col("verdict") != OK, struct(*records.columns)).alias(
        "record"
    )
    verdicts.replace(
        decode(with_size, schema).select(
            "seq_no", "shard", "payload_bytes", *VERDICT_COLUMNS, invalid_record
        )
    )
    quarantine.replace(
        filter_rejected(verdicts.read()).select("record.*", *VERDICT_COLUMNS)
    )
    return verdicts.read().drop("record")


def path_profile(records: DataFrame) -> DataFrame:
    """Infer a merged schema from all JSON objects: each path at any depth, with its type and record count."""
    path_counts = _map_payloads(
        records, json_walk.count_paths, json_walk.PATH_COUNTS_SCHEMA
    )

    def all_null_or_in(*kinds: str) -> Column:
        return bool_and(col("kind").isin("null", *kinds))

    merged_type = (
        when(all_null_or_in(), "null")
        .when(all_null_or_in("object"), "struct")
        .when(all_null_or_in("array"), "array")
        .when(all_null_or_in("boolean"), "boolean")
        .when(all_null_or_in("integer"), "bigint")
        .when(all_null_or_in("integer", "number"), "double")
        .otherwise("string")
    )
    return path_counts.groupBy("path").agg(
        merged_type.alias("merged_type"),
        F.sum("records").alias("records"),
        F.sum(when(col("kind") != "null", col("values")).otherwise(0)).alias(
            "filled_values"
        ),
    )


def schema_drift(records: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Report keys dropped when decoding with ``schema``, with record and device counts and first and last seen times.

    ``kind`` is 'case_variant' if the key differs from a declared key only in case, and 'new' otherwise.
    """
    key_structs = []
    is_declared = lit(False)
    is_case_variant = lit(False)
    declared_keys = _declared_keys(schema)
    for index, (path, keys) in enumerate(declared_keys.items()):
        parent = ".".join(path) or ROOT_PATH
        observed_keys = coalesce(object_keys("variant", *path), col("read_keys")[index])
        key_structs.append(
            struct(lit(parent).alias("parent"), observed_keys.alias("keys"))
        )
        is_declared |= (col("parent") == parent) & col("key_name").isin(keys)
        is_case_variant |= (col("parent") == parent) & ascii_lower(
            col("key_name")
        ).isin([k.lower() for k in keys])

    parsed = spread(records, "seq_no").withColumn(
        "variant", parse_variant(col("payload"))
    )
    unparsed_payload = when(isnull("variant"), col("payload"))
    fallback_keys = parse_with_udf(
        unparsed_payload,
        ArrayType(ArrayType(STRING)),
        partial(keys_at, paths=list(declared_keys)),
    )
    with_fallback_keys = parsed.withColumn("read_keys", fallback_keys)
    return (
        with_fallback_keys.select(
            "partition_key", "arrival_ts", inline(array(*key_structs))
        )
        .withColumn("key_name", explode("keys"))
        .where(~is_declared)
        .groupBy("parent", "key_name")
        .agg(
            when(is_case_variant, "case_variant").otherwise("new").alias("kind"),
            count("*").alias("records"),
            count_distinct("partition_key").alias("devices"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
    )


def undeclared_fields(
    records: DataFrame, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Return one row per leaf, at any depth, that is dropped when decoding with ``schema``, with its JSON Pointer."""
    return _map_payloads(
        records,
        partial(json_walk.undeclared_leaves, declared=_declared_keys(schema)),
        json_walk.LEAVES_SCHEMA,
    )


def _map_payloads(
    records: DataFrame, map_fn: Callable, output_schema: pa.Schema
) -> DataFrame:
    return spread(records.select("seq_no", "payload"), "seq_no").mapInArrow(
        map_fn, from_arrow_schema(output_schema)
    )


def _declared_keys(
    schema: StructType, path: tuple[str, ...] = ()
) -> dict[tuple[str, ...], set[str]]:
    """Return the field names of the root and of each nested struct, keyed by path."""
    keys_by_path = {path: set(schema.names)}
    for field in schema:
        if isinstance(field.dataType, StructType):
            keys_by_path |= _declared_keys(field.dataType, (*path, field.name))
    return keys_by_path
