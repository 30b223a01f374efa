"""Strict JSON parsing in the JVM.

Spark's parsers ignore anything after the first value, so ``{...}{...}`` would silently lose its second event.
To detect this, each payload is wrapped in an array and followed by a marker, which is the second element only if
the payload is exactly one value. The marker is random so that payloads cannot spoof it.
"""

import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    struct,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.paths import sql_string_literal

_MARKER = f"m{uuid4().hex[:16]}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Matches the end of a key followed by a value other than a string, boolean, null, plain integer or string array.
_OTHER_VALUE = (
    r'"\s*+:\s*+(?:\{|-0|-?\d++[.eE]|\[(?!(?:"(?:[^"\\]++|\\.)*+"|[\s,]|null)*+\]))'
)


def parse_wrapped(payload: Column, schema: StructType) -> Column:
    """Parse ``payload`` with ``schema`` in a single pass. Use :func:`unwrap_parsed` to extract the result."""
    element_schema = StructType([*schema, StructField(_MARKER, BooleanType())])
    wrapper_schema = StructType(
        [
            StructField(_MARKER, ArrayType(element_schema)),
            StructField("error", StringType()),
        ]
    )
    wrapped_json = concat(
        lit(f'{{"{_MARKER}":['), payload, lit(f',{{"{_MARKER}":true}}]}}')
    )
    return from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)


def unwrap_parsed(wrapped: Column, schema: StructType) -> Column:
    """Return the parsed struct if the payload was exactly one object conforming to the schema, otherwise null."""
    elements = wrapped[_MARKER]
    value = get(elements, 0)
    is_valid = wrapped["error"].isNull() & get(elements, 1)[_MARKER] & value.isNotNull()
    return when(is_valid, value.dropFields(_MARKER) if schema.fields else struct())


def may_lose_precision(payload: Column, schema: StructType) -> Column:
    """Return whether a string field may contain a fractional number, which Spark would round-trip through a double."""
    key_pattern = "|".join(sorted(set(map(re.escape, _string_field_names(schema)))))
    if not key_pattern:
        return lit(False)
    declared_or_escaped = rf'(?:{key_pattern})"|[^"\\]*+\\|(?<=\\")'
    return payload.rlike(rf'"(?=[^"]*+{_OTHER_VALUE})(?:{declared_or_escaped})')


def parse_variant(payload: Column) -> Column:
    """Parse exactly one JSON value as a variant. Return null for other input, duplicate keys or excessive nesting."""
    wrapped = try_parse_json(concat(lit("["), payload, lit(f',"{_MARKER}"]')))
    validated = F.filter(
        array(wrapped), lambda pair: try_variant_get(pair, "$[1]", "string") == _MARKER
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def object_keys(variant_expr: str, *path: str) -> Column:
    """Return the keys of the object at ``path`` in ``variant_expr``, if there is one, without copying its values."""
    json_path = "".join(f"['{key}']" if '"' in key else f'["{key}"]' for key in path)
    return map_keys(
        expr(
            f"try_variant_get({variant_expr}, {sql_string_literal('$' + json_path)}, 'map<string, struct<>>')"
        )
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` also maps the Kelvin sign to ``k``, which could match a declared key."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _string_field_names(data_type: DataType, field_name: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _string_field_names(field.dataType, field.name)
    elif isinstance(data_type, ArrayType):
        yield from _string_field_names(data_type.elementType, field_name)
    elif isinstance(data_type, MapType):
        yield from _string_field_names(data_type.valueType, field_name)
    elif isinstance(data_type, StringType):
        yield field_name
