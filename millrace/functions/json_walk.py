"""``mapInArrow`` functions for reports on arbitrarily nested JSON, which no fixed Spark expression can traverse."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Set
from typing import Any

import pyarrow as pa

from millrace.functions.conform import get_value_at_path
from millrace.functions.json_text import JsonParser, replace_lone_surrogates

PATH_COUNTS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "kind": pa.string(),
        "values": pa.int64(),
        "records": pa.int64(),
    }
)
LEAVES_SCHEMA = pa.schema(
    {
        "seq_no": pa.int64(),
        "pointer": pa.string(),
        "json_type": pa.string(),
        "text_value": pa.string(),
        "number_value": pa.float64(),
    }
)

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "number",
}


def count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch into partial counts of values per path and type, and of records containing each path."""
    for batch in batches:
        value_counts, record_counts = Counter(), Counter()
        for _, root in _parse_objects(batch, parse_int=_parse_integer):
            nodes = list(root.items())
            for path, value in nodes:
                if type(value) is dict:
                    nodes += [
                        (f"{path}.{key}", member) for key, member in value.items()
                    ]
                elif type(value) is list:
                    nodes += [(f"{path}[]", element) for element in value]
            value_counts.update([(path, type(value)) for path, value in nodes])
            record_counts.update({path for path, _ in nodes})
        rows = [
            (path, _JSON_TYPE_NAMES.get(kind, "null"), n, record_counts.pop(path, 0))
            for (path, kind), n in value_counts.items()
        ]
        yield _to_record_batch(rows, PATH_COUNTS_SCHEMA)


def undeclared_leaves(
    batches: Iterable[pa.RecordBatch], declared: Mapping[tuple[str, ...], Set[str]]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per leaf at or below an undeclared key. ``declared`` maps each path to its declared keys."""
    for batch in batches:
        rows = []
        for seq_no, root in _parse_objects(batch, parse_int=float):
            nodes = []
            for path, keys in declared.items():
                if type(parent := get_value_at_path(root, path)) is dict:
                    nodes += [
                        ("".join(map(_pointer_segment, (*path, key))), parent[key])
                        for key in parent.keys() - keys
                    ]
            for pointer, value in nodes:
                kind = type(value)
                if kind is dict and value:
                    nodes += [
                        (pointer + _pointer_segment(key), member)
                        for key, member in value.items()
                    ]
                elif kind is list and value:
                    nodes += [
                        (f"{pointer}/{index}", element)
                        for index, element in enumerate(value)
                    ]
                else:
                    text = (
                        value
                        if kind is str
                        else str(value).lower() if kind is bool else None
                    )
                    rows.append(
                        (
                            seq_no,
                            pointer,
                            _JSON_TYPE_NAMES.get(kind, "null"),
                            text,
                            value if kind is float else None,
                        )
                    )
        yield _to_record_batch(rows, LEAVES_SCHEMA)


def _parse_objects(
    batch: pa.RecordBatch, parse_int: Callable[[str], Any]
) -> Iterator[tuple[int, dict]]:
    """Yield the ``seq_no`` and parsed object for each payload that is exactly one valid JSON object."""
    parser = JsonParser(parse_int, float)
    for seq_no, payload in zip(
        batch["seq_no"].to_pylist(), batch["payload"].to_pylist()
    ):
        if (root := parser.object_in(payload)) is not None:
            yield seq_no, root


def _parse_integer(digits: str) -> int | float:
    return (
        int(digits)
        if len(digits) < 19 or (len(digits) < 21 and -(2**63) <= int(digits) < 2**63)
        else float(digits)
    )


def _pointer_segment(key: str) -> str:
    return "/" + key.replace("~", "~0").replace("/", "~1")


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    try:
        return pa.record_batch(
            [[row[index] for row in rows] for index in range(len(schema))], schema
        )
    except UnicodeEncodeError:
        sanitized = [
            tuple(
                replace_lone_surrogates(value) if type(value) is str else value
                for value in row
            )
            for row in rows
        ]
        return _to_record_batch(sanitized, schema)
