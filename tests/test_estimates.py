"""Sketches stay within their error bounds, measured against exact counts."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from millrace.analysis.devices import active_devices
from millrace.analysis.shards import hot_partition_keys
from millrace.functions.paths import leaves
from millrace.plans import health, traffic
from millrace.plans.shared_sql import IN_TIMESTAMP_RANGE, STREAM_SAMPLES_CTE
from millrace.schema import TABLE_SCHEMAS
from tests.builders import START
from tests.compare import collect_rows, sql_rows


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_active_devices_per_hour_day_and_overall(spark, tables):
    def build_grain_sql(grain, period, grouping="GROUP BY 2"):
        counts = "count(*), count(DISTINCT udid), count(DISTINCT hhid)"
        source = f"device_events WHERE ingestiontimestamp {IN_TIMESTAMP_RANGE}"
        return f"SELECT '{grain}', {period}, {counts} FROM {source} {grouping}"

    hourly_sql = build_grain_sql(
        "hour", "to_timestamp(ingestiontimestamp // 3600000 * 3600)"
    )
    daily_sql = build_grain_sql(
        "day", "to_timestamp(ingestiontimestamp // 86400000 * 86400)"
    )
    exact = sql_rows(
        f"{hourly_sql} UNION ALL {daily_sql} UNION ALL {build_grain_sql('all', 'NULL', '')}",
        tables,
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(traffic.approx_active_devices(spark, tables))
    }
    assert estimated == {
        row[:2]: (row[2], approx_estimate(row[3]), approx_estimate(row[4]))
        for row in exact
    }


def test_merged_sketches_estimate_high_cardinality_device_counts(spark):
    events = spark.range(600_000).selectExpr(
        "id * 100 AS ingestiontimestamp", "string(id % 250000) AS udid", "id AS hhid"
    )
    overall = active_devices(events).filter("grain = 'all'")
    assert collect_rows(overall) == [
        ("all", None, 600_000, approx_estimate(250_000), approx_estimate(600_000))
    ]


def test_estimates_cardinality_of_each_leaf_field(spark, tables):
    names = [leaf.dotted for leaf in leaves(TABLE_SCHEMAS["device_events"])]
    count_queries = (
        f"SELECT '{name}', count(e.{name}), count(DISTINCT e.{name}) FROM device_events AS e"
        for name in names
    )
    exact = {
        leaf: (non_null, approx_estimate(distinct))
        for leaf, non_null, distinct in sql_rows(
            " UNION ALL ".join(count_queries), tables
        )
    }
    assert {
        row[0]: row[1:]
        for row in collect_rows(traffic.approx_field_cardinality(spark, tables))
    } == exact


def test_latency_percentiles_are_samples_within_rank_error(spark, tables):
    sql = f"""WITH {STREAM_SAMPLES_CTE} SELECT stream_name, metric, list(value ORDER BY value) FROM stream_samples
              WHERE metric IN ('read_latency_ms', 'put_latency_ms', 'read_lag_ms') GROUP BY 1, 2"""
    groups = {(name, metric): values for name, metric, values in sql_rows(sql, tables)}
    for name, metric, count, max_value, *estimates in collect_rows(
        health.approx_latency_percentiles(spark, tables)
    ):
        values = groups.pop((name, metric))
        assert (count, max_value) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in values
            assert bisect_right(values, estimate) >= (quantile - 0.005) * count - 1
            assert bisect_left(values, estimate) <= (quantile + 0.005) * count + 1
    assert not groups


def test_detects_hot_keys_per_hour(spark, tables):
    sql = """SELECT date_trunc('hour', arrival_ts) AS hour, partition_key,
                    sum(count(*)) OVER (PARTITION BY hour), count(*)
             FROM stream_records GROUP BY 1, 2"""
    exact = {row[:2]: row[2:] for row in sql_rows(sql, tables)}
    reported = {
        row[:2]: row[2:]
        for row in collect_rows(traffic.approx_hot_partition_keys(spark, tables))
    }
    assert {
        key for key, (total, key_count) in exact.items() if key_count * 50 >= total
    } <= set(reported)
    for key, (hour_records, estimate) in reported.items():
        total, key_count = exact[key]
        assert (
            hour_records == total
            and key_count * 100 >= total
            and abs(estimate - key_count) * 100 <= total
        )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = when(col("id") % 50 == 0, "spread out").when(
        col("id").between(1, 10_204), "one burst"
    )
    key = key.when(col("id") % 101 == 0, "too small").otherwise(
        col("id").cast("string")
    )
    records = spark.range(500_000).select(
        lit(START).alias("arrival_ts"), key.alias("partition_key")
    )
    hot_keys = dict(
        collect_rows(hot_partition_keys(records).select("partition_key", "records"))
    )
    assert hot_keys == dict.fromkeys(
        ["spread out", "one burst"], pytest.approx(10_000, abs=5_000)
    )
