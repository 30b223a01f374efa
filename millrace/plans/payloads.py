"""Queries that inspect raw payloads: validation errors, inferred schema and nested arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, StructType

from millrace.analysis import payloads, preview
from millrace.analysis.repair import repair
from millrace.operators.decode import decode, decode_leniently, filter_rejected
from millrace.operators.flatten import lower_case_columns
from millrace.operators.relationalize import ELEMENT, ROOT, relationalize
from millrace.operators.respell import respell_keys
from millrace.operators.spread import spread
from millrace.schema import BIGINT, DOUBLE, EVENT_SCHEMA, STRING, struct
from millrace.session import work_folder
from millrace.sources.tables import read_table

IDENTITY_SCHEMA = StructType(
    [
        EVENT_SCHEMA[key]
        for key in ("eventId", "eventType", "udid", "deviceBrand", "appData", "userId")
    ]
)

# Viewing session fields that version 3 clients send in addition to the declared schema.
SESSION_DETAILS_SCHEMA = struct(
    eventId=STRING,
    sessionId=STRING,
    geo=struct(zone=STRING, roaming=BooleanType(), grid=struct(x=DOUBLE)),
    tags=ArrayType(STRING),
    event=struct(
        tracks=ArrayType(
            struct(
                kind=STRING,
                codec=struct(name=STRING, level=BIGINT),
                bitrates=ArrayType(BIGINT),
            )
        )
    ),
)


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validation result per raw record and quarantine the invalid records.

    Each result lists any fields with type mismatches, so client teams know what to fix.
    """
    return payloads.validate(
        _read_stream_records(spark, data_dir), work_folder(spark, "validate")
    )


def repair_rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event that can be recovered from a rejected record.

    Most rejected records are complete events with a minor error, such as a quoted number.
    """
    repaired_df = repair(
        filter_rejected(
            decode(
                spread(_read_stream_records(spark, data_dir), "seq_no"), EVENT_SCHEMA
            )
        )
    )
    event_columns = (
        f"decoded.{key}"
        for key in ("eventId", "eventType", "udid", "timestamp", "userId", "hhId")
    )
    return lower_case_columns(
        repaired_df.select("seq_no", "part", "verdict", "lost_fields", *event_columns)
    )


def normalize_key_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifying fields of each JSON object, matching top-level keys case-insensitively.

    Strict decoding would accept ``EventId`` as an undeclared key and leave ``eventid`` null.
    """
    normalized_df = respell_keys(
        spread(_read_stream_records(spark, data_dir), "seq_no"), EVENT_SCHEMA
    )
    events_df = lower_case_columns(
        decode_leniently(normalized_df, IDENTITY_SCHEMA).select(
            "seq_no", "respelled", "decoded.*"
        )
    )
    return events_df.selectExpr(
        "seq_no",
        "eventid",
        "eventtype",
        "udid",
        "devicebrand",
        "appdata.name AS appdata_name",
        "userid",
        "respelled",
    )


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three valid events by sequence number and print their full schema.

    Use this as a quick check that a table matches its declared schema.
    """
    events_df = preview.first_events(
        _read_stream_records(spark, data_dir), EVENT_SCHEMA
    )
    preview.show_schema("decoded events", events_df.schema)
    return events_df.selectExpr(
        "seq_no",
        "eventid",
        "eventtype",
        "udid",
        "timestamp",
        "event.action AS event_action",
    )


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per JSON path found in any payload, with its merged type and occurrence counts.

    This is the starting point for declaring or extending a schema.
    """
    return payloads.path_profile(_read_stream_records(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per undeclared key, with its first-seen and last-seen times and distinct device count.

    A key sent by many devices indicates a client release that needs a schema update; a key sent by only one is a
    device-specific anomaly.
    """
    return payloads.schema_drift(_read_stream_records(spark, data_dir))


def rescue_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per value outside the declared schema, identified by its JSON Pointer.

    Storing these alongside the flattened events allows columns added later to be backfilled.
    """
    return payloads.undeclared_fields(_read_stream_records(spark, data_dir))


def relationalize_root_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row of session details per record, with its tag and track counts.

    The child tables join to this table on ``seq_no``.
    """
    return _session_table(spark, data_dir, ROOT)


def relationalize_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per media track in each record, so that codecs can be counted with a plain ``GROUP BY``."""
    return _session_table(spark, data_dir, "event.tracks")


def relationalize_nested_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per available bitrate in each media track, with its track index and bitrate index."""
    return _session_table(spark, data_dir, "event.tracks[].bitrates").withColumnRenamed(
        ELEMENT, "bitrate"
    )


def _read_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_records")


def _session_table(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    decoded_df = decode_leniently(
        spread(_read_stream_records(spark, data_dir), "seq_no"), SESSION_DETAILS_SCHEMA
    )
    table_df = relationalize(
        lower_case_columns(decoded_df.select("seq_no", "decoded.*")), ["seq_no"], "_"
    )[path]
    return table_df.withColumnsRenamed(
        {"index_0": "track_index", "index_1": "bitrate_index"}
    )
