"""All payloads in this module, including malformed ones, are synthetic test data."""

from collections import defaultdict

import pytest

from millrace.analysis import payloads
from millrace.operators.decode import decode, decode_leniently
from millrace.operators.respell import respell_keys
from millrace.plans.payloads import preview_events
from millrace.schema import EVENT_SCHEMA
from tests import json_model
from tests.builders import timestamp_at, make_dataframe, record, make_records
from tests.compare import assert_rows

PAYLOADS = json_model.generate_fuzz_payloads()
OBJECTS = json_model.parse_objects(PAYLOADS)
DECLARED_FIELDS = {
    (): EVENT_SCHEMA.names,
    **{
        (name,): EVENT_SCHEMA[name].dataType.names
        for name in ("appData", "event", "header")
    },
}
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
}


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        record(n, payload, key=f"device-{n % 7}", second=n)
        for n, payload in enumerate(PAYLOADS)
    ]
    return make_dataframe(spark, "stream_records", rows)


def ascii_lower(text):
    return text.encode().lower().decode()


def find_undeclared_keys(root):
    """Yield the path segments and value of each key that is not declared in the schema."""
    for segments, value in json_model.walk_nodes(root):
        if isinstance(segments[-1], str) and segments[-1] not in DECLARED_FIELDS.get(
            segments[:-1], segments
        ):
            yield segments, value


def test_top_level_key_matching_ignores_ascii_case(records):
    def build_expected_row(root):
        values, variant_count = [], 0
        for field in EVENT_SCHEMA:
            variants = sorted(
                key
                for key in root
                if key != field.name and ascii_lower(key) == field.name.lower()
            )
            key = field.name if field.name in root or not variants else variants[0]
            values.append(json_model.conform_to_type(root.get(key), field.dataType))
            variant_count += len(variants)
        return *values, variant_count

    decoded_df = decode_leniently(
        respell_keys(records, EVENT_SCHEMA), EVENT_SCHEMA
    ).select("seq_no", "decoded.*", "respelled")
    assert_rows(
        decoded_df, [(n, *build_expected_row(root)) for n, root in OBJECTS.items()]
    )


def test_path_profile_lists_every_path_at_any_depth(records):
    values_by_path = defaultdict(list)
    seq_nos_by_path = defaultdict(set)
    for seq_no, root in OBJECTS.items():
        for segments, value in json_model.walk_nodes(root):
            path = "".join(
                f".{segment}" if isinstance(segment, str) else "[]"
                for segment in segments
            )[1:]
            seq_nos_by_path[path].add(seq_no)
            values_by_path[path] += [] if value is None else [value]

    def infer_common_type(values):
        json_types = {JSON_TYPES[type(value)] for value in values}
        if json_types == {"number"}:
            return "bigint" if all(map(json_model.is_bigint, values)) else "double"
        return (
            "null"
            if not json_types
            else (
                "string"
                if len(json_types) > 1
                else json_types.pop().replace("object", "struct")
            )
        )

    expected = [
        (path, infer_common_type(values), len(seq_nos_by_path[path]), len(values))
        for path, values in values_by_path.items()
    ]
    assert_rows(payloads.path_profile(records), expected)


def test_schema_drift_counts_each_undeclared_key(records):
    seq_nos_by_key = defaultdict(list)
    for seq_no, root in OBJECTS.items():
        for segments, _ in find_undeclared_keys(root):
            seq_nos_by_key[segments[:-1], segments[-1]].append(seq_no)
    expected = []
    for (parent_path, key), seq_nos in seq_nos_by_key.items():
        kind = (
            "case_variant"
            if ascii_lower(key) in map(str.lower, DECLARED_FIELDS[parent_path])
            else "new"
        )
        device_count = len({seq_no % 7 for seq_no in seq_nos})
        expected.append(
            (
                "".join(parent_path) or "$",
                key,
                kind,
                len(seq_nos),
                device_count,
                timestamp_at(min(seq_nos)),
                timestamp_at(max(seq_nos)),
            )
        )
    assert_rows(payloads.schema_drift(records), expected)


def test_every_undeclared_leaf_is_rescued(records):
    expected = []
    for seq_no, root in OBJECTS.items():
        for undeclared_node in find_undeclared_keys(root):
            for segments, value in [
                undeclared_node,
                *json_model.walk_nodes(undeclared_node[1], undeclared_node[0]),
            ]:
                json_type = JSON_TYPES.get(type(value), "null")
                if json_type in ("object", "array") and value:
                    continue
                pointer = "".join(
                    "/" + str(segment).replace("~", "~0").replace("/", "~1")
                    for segment in segments
                )
                text = {"string": value, "boolean": str(value).lower()}.get(json_type)
                expected.append(
                    (
                        seq_no,
                        pointer,
                        json_type,
                        text,
                        float(value) if json_type == "number" else None,
                    )
                )
    assert_rows(payloads.undeclared_fields(records), expected)


def test_unpaired_surrogate_does_not_fail_the_job(spark):
    records = make_dataframe(
        spark, "stream_records", make_records(['{"note":"a\\ud800b"}'])
    )
    assert_rows(
        payloads.undeclared_fields(records), [(0, "/note", "string", "a?b", None)]
    )


def test_preview_shows_the_decoded_schema(spark, odd_tables, capsys):
    preview_events(spark, odd_tables)
    assert "wifiSignal: float" in capsys.readouterr().err


def test_reports_handle_deeply_nested_payloads(spark):
    records = make_dataframe(
        spark, "stream_records", make_records(['{"a":' * 900 + "1" + "}" * 900])
    )
    assert payloads.path_profile(records).count() == 900
    assert_rows(
        payloads.undeclared_fields(records), [(0, "/a" * 900, "number", None, 1.0)]
    )
