"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from millrace.operators.decode import decode, select_decoded_events
from millrace.operators.flatten import flatten
from millrace.operators.routing import route_event_types
from millrace.plans import health, ingest, live, traffic, trials, widgets
from millrace.plans.support import discover_queries, prepare_replay
from millrace.schema import EVENT_SCHEMA
from millrace.sources.tables import read_table
from millrace.streaming.dedup import start_dedup

REPORTS = discover_queries(health, traffic, trials)
STATEFUL_JOBS = discover_queries(live)
WIDGETS = discover_queries(widgets)

# These queries check a table's row count before broadcasting it.
CHECKED_BROADCASTS = {"health_dashboard"}


@pytest.fixture
def plan_of(capsys):
    def explain_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


@pytest.fixture
def written_plans(plan_of, monkeypatch):
    """Capture the plan of every write in the test, including materialized stages and micro-batches."""
    plans = []

    def with_plan_capture(write):
        return lambda writer, path, **options: plans.append(
            plan_of(writer._df)
        ) or write(writer, path, **options)

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_decoding_routing_and_flattening_parse_once_without_a_shuffle(
    spark, sample_tables, plan_of
):
    events_df = select_decoded_events(
        decode(read_table(spark, sample_tables, "stream_records"), EVENT_SCHEMA)
    )
    plan = plan_of(flatten(route_event_types(events_df, "error,metric")))
    assert plan.count("from_json(") == 1
    assert set(extract_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "Filter",
        "ArrowEvalPython",
    }
    assert extract_operators(plan).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name", WIDGETS)
def test_widget_uses_one_filtered_scan_and_one_shuffle_with_partial_aggregation(
    spark, sample_tables, plan_of, name
):
    plan = plan_of(WIDGETS[name](spark, sample_tables))
    assert extract_operators(plan)[:6] == [
        "Scan",
        "Filter",
        "Project",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert extract_operators(plan).count("Exchange") == 1
    assert re.search(r"PushedFilters: .*(EqualTo|In)\(metric,", plan)
    assert "received_ts" not in plan


def test_routing_pushes_down_event_type_filter_and_prunes_nested_columns(
    spark, sample_tables, plan_of
):
    plan = plan_of(ingest.route_event_types(spark, sample_tables))
    assert "In(eventtype" in plan and "event:struct<action:string>" in plan


@pytest.mark.parametrize("name", REPORTS | STATEFUL_JOBS)
def test_plans_avoid_unchecked_broadcasts_cross_joins_and_single_partition_bottlenecks(
    spark, odd_tables, plan_of, written_plans, cluster_like, name
):
    final_plan = plan_of((REPORTS | STATEFUL_JOBS)[name](spark, odd_tables))
    assert "BroadcastExchange" not in extract_operators(final_plan)
    for plan in [*written_plans, final_plan]:
        assert not {"CartesianProduct", "BatchEvalPython"} & set(
            extract_operators(plan)
        )
        assert (
            "BroadcastExchange" not in extract_operators(plan)
            or name in CHECKED_BROADCASTS
        )
        assert not re.search(r"collect_list|collect_set|\bpercentile\(|median\(", plan)
        nodes = plan.split("\n\n")
        for previous_node, node in zip(nodes, nodes[1:]):
            assert "SinglePartition" not in node or "partial_" in previous_node


def test_sketches_are_not_merged_in_a_single_partition(spark, odd_tables, plan_of):
    assert "SinglePartition" not in plan_of(
        traffic.approx_field_cardinality(spark, odd_tables)
    )


def test_dedup_avoids_python_udfs_and_uses_partial_aggregation(
    spark, odd_tables, written_plans, capsys
):
    query = start_dedup(
        spark, prepare_replay(spark, odd_tables, "device_events", "dedup")
    )
    query.awaitTermination()
    query.explain()
    for plan, partial_agg in (capsys.readouterr().out, "partial_count"), (
        written_plans[0],
        "partial_first",
    ):
        assert partial_agg in plan and not re.search("Arrow|Pandas|EvalPython", plan)
