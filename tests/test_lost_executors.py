"""Multi-step jobs produce the same result when all executor-held data is lost between steps."""

import pytest

from millrace.plans import (
    health,
    health_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    traffic,
    traffic_sql,
)
from tests.compare import assert_matches_sql
from tests.crashes import losing_executors

QUERIES = [
    (ingest.flatten_stream_to_csv, ingest_sql.VALID_EVENTS),
    (ingest.fan_out_by_event_type, ingest_sql.EVENTS_PER_ROUTE),
    (ingest.relationalize_stream_inferred, ingest_sql.RELATIONAL_TABLE_SIZES),
    (ingest.compact_landed_csv, ingest_sql.LANDED_EVENTS),
    (live.stream_lag_alarms, live_sql.LAG_ALARMS),
    (health.latency_anomalies, health_sql.LATENCY_ANOMALIES),
    (traffic.device_identity_groups, traffic_sql.IDENTITY_GROUPS),
]


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_result_matches_sql_after_executor_loss(spark, odd_tables, query, sql):
    with losing_executors(spark):
        assert_matches_sql(query(spark, odd_tables), sql, odd_tables)
