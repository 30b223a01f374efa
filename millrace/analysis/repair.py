"""Recover events from records rejected during decoding."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, inline, lit, regexp_replace, when
from pyspark.sql.types import ArrayType, StructType

from millrace.functions.conform import conform, parse_with_udf
from millrace.functions.json_text import JsonParser
from millrace.schema import EVENT_SCHEMA, INT, STRING, struct

# Match through a closing brace that is outside any string and directly followed by an opening brace.
_CONCATENATED_OBJECT_PATTERN = r'\G((?:[^"}]++|"(?:[^"\\]++|\\.)*+"|\}(?!\s*+\{))*+\})'


def repair(rejected: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Return one row per recovered event, with the event in ``decoded`` and its index within the record in ``part``.

    Concatenated objects and arrays of objects are split, and quoted numbers are parsed. Any other type mismatch
    becomes null and is listed in ``lost_fields``. Truncated JSON is not recovered.
    """

    def parse_events(parser: JsonParser, text: str) -> list[dict]:
        try:
            values = parser.parse(text)
        except ValueError:
            return []
        return [
            dict(
                zip(("decoded", "lost_fields"), conform(value, schema, unquote=True)),
                part=part,
            )
            for part, value in enumerate(values if type(values) is list else [])
            if type(value) is dict
        ]

    wrapped_objects = concat(
        lit("["),
        regexp_replace("payload", _CONCATENATED_OBJECT_PATTERN, "$1,"),
        lit("]"),
    )
    json_array = when(col("verdict") == "not_object", col("payload")).otherwise(
        wrapped_objects
    )
    recovered_events = parse_with_udf(
        json_array,
        ArrayType(struct(part=INT, lost_fields=STRING, decoded=schema)),
        parse_events,
    )
    return rejected.select("seq_no", "verdict", inline(recovered_events))
