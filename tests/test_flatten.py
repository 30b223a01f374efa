import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType, StructType

from millrace.archive import backfill
from millrace.operators.flatten import (
    flat_schema,
    flatten,
    flatten_for_table,
    lower_case_columns,
)
from millrace.operators.relationalize import relationalize
from millrace.operators.routing import route_event_types
from millrace.schema import BIGINT, STRING, TABLE_SCHEMAS, struct
from tests.builders import make_dataframe
from tests.compare import assert_rows, collect_rows


def struct_strategy(field_types):
    return st.dictionaries(
        st.sampled_from(["a", "b", "c d", "e`f"]), field_types, min_size=1
    ).map(lambda f: struct(**f))


SCALAR_TYPES = st.sampled_from([BIGINT, STRING])
DATA_TYPES = st.recursive(
    SCALAR_TYPES,
    lambda inner: struct_strategy(inner) | inner.map(ArrayType),
    max_leaves=5,
)


def values(data_type):
    if isinstance(data_type, StructType):
        return st.fixed_dictionaries(
            {field.name: values(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return st.none() | st.lists(values(data_type.elementType), max_size=3)
    return st.none() | (
        st.integers(-9, 9) if data_type == BIGINT else st.text("xy", max_size=2)
    )


def test_flat_event_schema_has_64_columns_in_schema_order():
    names = flat_schema(TABLE_SCHEMAS["device_events"]).names
    assert len(names) == 64
    assert names[:4] == ["apiversion", "appdata.name", "appdata.version", "devicebrand"]
    assert {"devicebrand", "header.deviceBrand", "event.errorCode"} < set(names)


def test_flatten_preserves_rows_types_and_nulls(spark):
    nested_df = spark.createDataFrame(
        [(1, (("x", [1]), 2.5)), (2, (None, None)), (3, None), (3, None)],
        "id int, a struct<B: struct<c: string, d: array<int>>, e: float>",
    )
    flat_df = flatten(nested_df)
    assert flat_df.dtypes == [
        ("id", "int"),
        ("a.B.c", "string"),
        ("a.B.d", "array<int>"),
        ("a.e", "float"),
    ]
    assert_rows(
        flat_df,
        [
            (1, "x", [1], 2.5),
            (2, None, None, None),
            (3, None, None, None),
            (3, None, None, None),
        ],
    )
    assert flatten_for_table(nested_df, "__").columns == [
        "id",
        "a__b__c",
        "a__b__d",
        "a__e",
    ]


@pytest.mark.parametrize(
    ("schema", "separator"),
    [("`a.b` int, a struct<b: int>", "."), ("A_B int, a struct<b: int>", "_")],
)
def test_flatten_rejects_column_name_collisions(spark, schema, separator):
    with pytest.raises(ValueError, match="collide"):
        flatten(spark.createDataFrame([], schema), separator)


def test_lower_case_columns_rejects_names_differing_only_in_case(spark):
    with pytest.raises(ValueError, match="eventid"):
        lower_case_columns(spark.createDataFrame([], "eventId int, eventid int"))


def test_backfill_is_idempotent(spark, tmp_path):
    nested_df = spark.createDataFrame(
        [((1,),), ((1,),), (None,)], "Outer struct<Inner: int>"
    )
    for _ in range(2):
        table = backfill(nested_df, str(tmp_path), separator="__")
        assert table.dtypes == [("outer__inner", "int")]
        assert_rows(table, [(1,), (1,), (None,)])


def test_relationalize_creates_child_tables_for_sibling_and_nested_arrays(spark):
    nested_df = spark.createDataFrame(
        [(1, ["a", None], ([("v", [5, 5]), None],)), (2, [], (None,)), (3, None, None)],
        "id int, tags array<string>, event struct<tracks: array<struct<kind: string, rates: array<int>>>>",
    )
    tables = relationalize(nested_df, ["id"])
    assert {path: table.columns for path, table in tables.items()} == {
        "$": ["id", "tags", "event.tracks"],
        "tags": ["id", "index_0", "value"],
        "event.tracks": ["id", "index_0", "kind", "rates"],
        "event.tracks[].rates": ["id", "index_0", "index_1", "value"],
    }
    assert_rows(tables["$"], [(1, 2, 2), (2, 0, None), (3, None, None)])
    assert_rows(tables["tags"], [(1, 0, "a"), (1, 1, None)])
    assert_rows(tables["event.tracks"], [(1, 0, "v", 2), (1, 1, None, None)])
    assert_rows(tables["event.tracks[].rates"], [(1, 0, 0, 5), (1, 0, 1, 5)])


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(schema=struct_strategy(DATA_TYPES), data=st.data())
def test_relationalize_round_trips_nested_rows(spark, schema, data):
    originals = data.draw(st.lists(values(schema), min_size=1, max_size=3))
    nested_df = spark.createDataFrame(
        list(enumerate(originals)), struct(id=BIGINT, row=schema)
    ).select("id", "row.*")
    rows_by_key = {}
    for path, table in relationalize(nested_df, ["id"]).items():
        key_length = sum(
            name == "id" or name.startswith("index_") for name in table.columns
        )
        rows_by_key |= {
            (path, row[:key_length]): dict(zip(table.columns, row))
            for row in collect_rows(table)
        }

    def rebuild(data_type, table, key, field_path):
        if isinstance(data_type, StructType):
            return {
                field.name: rebuild(
                    field.dataType, table, key, (*field_path, field.name)
                )
                for field in data_type
            }
        value = rows_by_key[table, key][".".join(field_path) or "value"]
        if value is None or not isinstance(data_type, ArrayType):
            return value
        child_table = ".".join(
            field_path if table == "$" else (f"{table}[]", *field_path)
        )
        return [
            rebuild(data_type.elementType, child_table, (*key, index), ())
            for index in range(value)
        ]

    assert [
        rebuild(schema, "$", (row_id,), ()) for row_id in range(len(originals))
    ] == originals


@pytest.mark.parametrize(
    ("listed", "expected"),
    [
        ("a,b", [(0, "a"), (1, "b")]),
        ("a,a", [(0, "a"), (1, "a")]),
        ("x, b", [(1, " b")]),
        ("", [(0, "")]),
        ("null", []),
    ],
)
def test_routing_matches_listed_event_types_exactly(spark, listed, expected):
    events = make_dataframe(
        spark,
        "device_events",
        [{"eventtype": name} for name in ("a", "A", "b", " b", "", None)],
    )
    assert_rows(
        route_event_types(events, listed).select("entry_index", "eventtype"), expected
    )
