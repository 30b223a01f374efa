"""Fallback Python parsing for the few payloads that Spark's parser rejects or cannot represent losslessly."""

import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import date, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace.functions.json_text import JsonParser, RawJson, as_text

OK = "ok"

_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")


def parse_with_udf(
    payload: Column, result_type: DataType, parse_fn: Callable[[JsonParser, str], Any]
) -> Column:
    """Apply ``parse_fn`` to non-null payloads. Null out any that do not need it first, so they never leave the JVM."""
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def parse_payloads(payloads: pa.Array) -> pa.Array:
        parser = JsonParser()
        encoded = payloads.dictionary_encode()
        return pa.array(
            [parse_fn(parser, text) for text in encoded.dictionary.to_pylist()],
            arrow_type,
        ).take(encoded.indices)

    return parse_payloads(payload)


def validate_json_object(parser: JsonParser, payload: str) -> tuple[str, Any]:
    """Check that a payload is exactly one JSON object. Return 'ok' or the rejection reason, and the parsed value."""
    try:
        value = parser.parse(payload)
    except ValueError:
        return "malformed" if payload.strip(" \t\n\r") else "blank", None
    return OK if type(value) is dict else "not_object", value


def judge(
    parser: JsonParser, payload: str, schema: StructType
) -> tuple[str, str | None, dict | None]:
    """Validate a payload and return its verdict, the fields with type mismatches and the values that could be decoded."""
    verdict, value = validate_json_object(parser, payload)
    decoded, invalid_paths = conform(value, schema) if verdict == OK else (None, None)
    return "wrong_type" if invalid_paths else verdict, invalid_paths, decoded


def get_value_at_path(value: Any, keys: Iterable[str]) -> Any:
    for key in keys:
        value = value.get(key) if type(value) is dict else None
    return value


def extract_path_strings(
    parser: JsonParser, payload: str, paths: Sequence[Sequence[str]]
) -> list[str | None]:
    """Extract the value at each path as a string. The payload must be valid JSON."""
    value = parser.parse(payload)
    return [as_text(get_value_at_path(value, path)) for path in paths]


def keys_at(
    parser: JsonParser, payload: str, paths: Sequence[Sequence[str]]
) -> list[list[str] | None]:
    """Return the keys at each path, or None where the payload or the value at that path is not a single JSON object."""
    root = parser.object_in(payload)
    values = (get_value_at_path(root, path) for path in paths)
    return [
        list(map(as_text, value)) if type(value) is dict else None for value in values
    ]


def conform(
    root: dict, schema: StructType, unquote: bool = False
) -> tuple[dict, str | None]:
    """Return a parsed object conformed to ``schema`` with type mismatches set to null, and their sorted paths, if any.

    Unlike a cast, this rejects ``1.5`` as an integer, and accepts quoted numbers like ``"12"`` only with ``unquote``.
    """
    invalid_paths = set()

    def convert_value(value: Any, data_type: DataType, path: str) -> Any:
        value_type = type(value)
        is_number = value_type is RawJson or (
            unquote and value_type is str and _NUMBER.fullmatch(value)
        )
        match data_type:
            case _ if value is None:
                return None
            case StringType():
                return as_text(value)
            case StructType() if value_type is dict:
                return {
                    f.name: convert_value(
                        value.get(f.name), f.dataType, f"{path}.{f.name}"
                    )
                    for f in data_type
                }
            case MapType() if value_type is dict:
                return [
                    (
                        as_text(key),
                        convert_value(value[key], data_type.valueType, f"{path}[]"),
                    )
                    for key in value
                ]
            case ArrayType() if value_type is list:
                return [
                    convert_value(element, data_type.elementType, f"{path}[]")
                    for element in value
                ]
            case BooleanType() if value_type is bool:
                return value
            case FloatType() | DoubleType() if is_number:
                return float(value)
            case NumericType() if is_number:
                with suppress(ValueError):
                    return (
                        pa.scalar(value, pa.string())
                        .cast(to_arrow_type(data_type))
                        .as_py()
                    )
            case DateType() if value_type is str:
                with suppress(ValueError):
                    return date.fromisoformat(value)
            case TimestampType() | TimestampNTZType() if value_type is str:
                with suppress(ValueError):
                    return datetime.fromisoformat(value)
        invalid_paths.add(path.removeprefix("."))
        return None

    return convert_value(root, schema, ""), ",".join(sorted(invalid_paths)) or None
