"""A pure-Python reference implementation of payload parsing and validation, with payloads that exercise it.

All payloads, including the malformed ones, are synthetic.
"""

import json
import random

import numpy as np
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructType,
)

MALFORMED = object()

EDGE_CASE_PAYLOADS = [
    "",
    " \t\r\n",
    "\f",
    "\u00a0",
    "\ufeff{}",
    "{}",
    " \n{ }\r\n",
    "{}\0",
    "{}{}",
    "{},{}",
    "{},",
    ",{}",
    "{} x",
    "{}]",
    "{}]}",
    '{}],"x":[{}',
    '{}],"error":[{}',
    "[{}]",
    "[]",
    "null",
    "null,{}",
    "true",
    '"text"',
    '"{}"',
    '"',
    "12 13",
    "NaN",
    "{'udid':'d'}",
    '{udid:"d"}',
    '{"udid":"d",}',
    '{"udid":"d"/**/}',
    '{"udid":"raw\ttab"}',
    '{"other":"raw\ttab"}',
    '{"other":"\\x"}',
    '{"other":[1,]}',
    '{"other":Infinity}',
    '{"other":01}',
    '{"other":.5}',
    '{"other":+1}',
    '{"error":"a key like any other"}',
    '{"userId":1.0}',
    '{"userId":1e3}',
    '{"userId":-0}',
    '{"userId":""}',
    '{"userId":-9223372036854775808,"hhId":9223372036854775807}',
    '{"userId":-9223372036854775809,"hhId":9223372036854775808}',
    '{"userId":' + "9" * 60 + "}",
    '{"userId":"x","userId":2,"udid":"kept"}',
    '{"userId":2,"userId":"x"}',
    '{"userId":2,"userId":null}',
    '{"event":{"action":"a"},"event":{"status":"b"}}',
    '{"event":[{"action":"a"}],"udid":"after"}',
    '{"userId":{"udid":"inner"},"eventId":"after"}',
    '{"event":{"value":"NaN"}}',
    '{"event":{"value":NaN}}',
    '{"event":{"value":1e2,"wifiSignal":-7,"mediaPosition":123456789012345678901234567890}}',
    '{"event":""}',
    '{"\\u0075did":"\\ud83d\\ude00\\u00e9\\/"}',
    '{"external\u212aey":"kelvin","EXTERNALKEY":"ascii","udİd":"dotted"," udid":"padded"}',
    '{"UDID":"upper","Udid":"title","udiD":"last"}',
    '{"udid":null,"UDID":"loses to an explicit null"}',
    '{"USERID":7.0,"Event":{"bitrate":2.0},"HHID":"12"}',
    '{"UDID":{"z":1.0,"a":"12"}}',
    '{"USERID":1,"USERID":2,"UDID":"\\"x\\""} ',
    '{"UDID":"first"}{"UDID":"second"}',
    '{"a.b":1,"a":{"b":"same path"},"c[]":true,"c":[false]}',
    '{"":{"":[[],{}]},"~/":0}',
    '{"deep":' + "[" * 120 + "1" + "]" * 120 + "}",
]

_KEYS = (
    "udid UDID userId userid eventId timestamp appData AppData event header name action Action value bitrate x"
).split()
_SCALARS = [None, True, False, 0, -7, 2**63 - 1, 2**63, 1.5, "", "12", "é\n", "😀"]


class JsonText:
    """A matcher that equals any JSON serialization of a value, since serializers may escape different characters."""

    def __init__(self, value):
        self._text = json.dumps(value)

    def __eq__(self, other):
        return isinstance(other, str) and json.dumps(json.loads(other)) == self._text

    def __repr__(self):
        return self._text


def generate_fuzz_payloads(count=1500, seed=3):
    """Return the edge-case payloads plus ``count`` random JSON objects, about 20% with one character mutated."""
    rng = random.Random(seed)

    def generate_value(depth):
        draw = rng.random()
        if depth and (depth > 3 or draw < 0.6):
            return rng.choice(_SCALARS)
        if depth and draw < 0.75:
            return [generate_value(depth + 1) for _ in range(rng.randrange(3))]
        return {
            key: generate_value(depth + 1)
            for key in sorted(rng.sample(_KEYS, rng.randrange(5)))
        }

    def generate_payload():
        payload = json.dumps(
            generate_value(0),
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, 1]),
        )
        index = rng.randrange(len(payload))
        return (
            payload
            if rng.random() < 0.8
            else payload[:index] + rng.choice('{}[],:"\\') + payload[index + 1 :]
        )

    return [*EDGE_CASE_PAYLOADS, *(generate_payload() for _ in range(count))]


def parse(payload):
    """Parse a JSON payload or return ``MALFORMED``. Lone surrogates, which UTF-8 cannot encode, become '?'."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return MALFORMED
    return json.loads(json.dumps(value, ensure_ascii=False).encode(errors="replace"))


def parse_objects(payloads):
    return {
        seq_no: root
        for seq_no, root in enumerate(map(parse, payloads))
        if isinstance(root, dict)
    }


def is_bigint(value):
    return type(value) is int and -(2**63) <= value < 2**63


def conform_to_type(value, data_type):
    """Convert ``value`` to ``data_type``, replacing values of an incompatible JSON type with None."""
    match data_type:
        case _ if value is None:
            return None
        case StringType():
            return value if isinstance(value, str) else JsonText(value)
        case LongType() if is_bigint(value):
            return value
        case FloatType() if type(value) in (int, float):
            return float(np.float32(value))
        case DoubleType() if type(value) in (int, float):
            return float(value)
        case BooleanType() if isinstance(value, bool):
            return value
        case ArrayType() if isinstance(value, list):
            return [conform_to_type(item, data_type.elementType) for item in value]
        case StructType() if isinstance(value, dict):
            return {
                field.name: conform_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
    return None


def find_type_mismatches(value, data_type, path=""):
    if value is None:
        return set()
    if conform_to_type(value, data_type) is None:
        return {path}
    if isinstance(data_type, StructType):
        mismatches = (
            find_type_mismatches(
                value.get(f.name), f.dataType, f"{path}.{f.name}".lstrip(".")
            )
            for f in data_type
        )
        return set().union(*mismatches)
    if isinstance(data_type, ArrayType):
        return set().union(
            *(
                find_type_mismatches(item, data_type.elementType, f"{path}[]")
                for item in value
            )
        )
    return set()


def validate_payload(payload, schema):
    """Validate ``payload`` against ``schema`` and return ``(verdict, bad_fields, decoded_value)``."""
    root = parse(payload)
    if not payload.strip(" \t\r\n"):
        return "blank", None, None
    if not isinstance(root, dict):
        return "malformed" if root is MALFORMED else "not_object", None, None
    if bad_fields := find_type_mismatches(root, schema):
        return "wrong_type", ",".join(sorted(bad_fields)), None
    return "ok", None, conform_to_type(root, schema)


def walk_nodes(value, path=()):
    """Yield ``(path, node)`` for every descendant of ``value``. Each path is a tuple of keys and array indices."""
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for segment, child in children:
        yield (*path, segment), child
        yield from walk_nodes(child, (*path, segment))
