"""DuckDB SQL equivalents of the exact (non-approximate) device traffic queries."""

from pyspark.sql.types import StringType

from millrace.functions.paths import Leaf, leaves
from millrace.plans.shared_sql import IN_TIMESTAMP_RANGE
from millrace.schema import TABLE_SCHEMAS

SHARD_LOAD = """
WITH seconds AS (
    SELECT shard, count(*) AS records, sum(strlen(payload)) AS bytes
    FROM stream_records GROUP BY shard, date_trunc('second', arrival_ts)
),
traffic AS (
    SELECT shard, sum(records)::BIGINT AS records, sum(bytes)::BIGINT AS payload_bytes,
           max(greatest(records / 1000, bytes / 1048576)) AS peak_use
    FROM seconds GROUP BY 1
),
keys AS (
    SELECT shard, count(*) AS key_count, first(partition_key ORDER BY sent DESC, partition_key) AS top_key,
           max(sent) AS top_key_records
    FROM (SELECT shard, partition_key, count(*) AS sent FROM stream_records GROUP BY 1, 2) GROUP BY 1
)
SELECT shard, records, payload_bytes, records / sum(records) OVER () AS record_share, key_count, top_key,
       top_key_records, peak_use
FROM traffic JOIN keys USING (shard)
"""


def _fill_rate_sql(leaf: Leaf) -> str:
    column = f"device_events.{leaf.dotted}"
    max_length_expr = (
        f"max(length({column}))" if isinstance(leaf.data_type, StringType) else "NULL"
    )
    return f"""
    SELECT eventtype, '{leaf.dotted}' AS leaf, count(*) AS events, count({column}) AS filled,
           count({column}) / count(*) AS fill_rate, {max_length_expr}::INT AS max_chars
    FROM device_events GROUP BY 1"""


FILL_PROFILE = " UNION ALL ".join(
    map(_fill_rate_sql, leaves(TABLE_SCHEMAS["device_events"]))
)

INGEST_DELAYS = f"""
WITH delays AS (
    SELECT to_timestamp(ingestiontimestamp // 3600000 * 3600) AS hour_start, deviceclass,
           ingestiontimestamp - timestamp AS delay
    FROM device_events WHERE timestamp {IN_TIMESTAMP_RANGE} AND ingestiontimestamp {IN_TIMESTAMP_RANGE}
)
SELECT hour_start, deviceclass, count(*) AS events, count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (delay > 10000) AS late, list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_ms,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_ms, max(delay) AS max_ms
FROM delays GROUP BY 1, 2
"""

SEQUENCE_AUDIT = """
WITH numbered AS MATERIALIZED (
    SELECT udid, sequenceid::BIGINT AS number
    FROM device_events WHERE udid IS NOT NULL AND regexp_full_match(sequenceid, '[0-9]{1,18}')
),
steps AS (SELECT *, number - lag(number) OVER (PARTITION BY udid ORDER BY number) AS step FROM numbered)
SELECT udid, count(*) AS events, min(number) AS first_no, max(number) AS last_no,
       count(*) - count(DISTINCT number) AS repeats, last_no - first_no + 1 - count(DISTINCT number) AS missing,
       count(*) FILTER (step > 1) AS gaps, greatest(max(step) - 1, 0) AS longest_gap
FROM steps GROUP BY 1
"""

IDENTITY_GROUPS = """
WITH RECURSIVE uses AS (SELECT DISTINCT udid, unnest(['u' || userid, 'h' || hhid]) AS id FROM device_events),
links AS MATERIALIZED (SELECT DISTINCT a.udid, b.udid AS other FROM uses AS a JOIN uses AS b USING (id)),
reach(origin, udid) AS (
    SELECT DISTINCT udid, udid FROM device_events WHERE udid IS NOT NULL
    UNION
    SELECT origin, other FROM reach JOIN links USING (udid) WHERE other IS NOT NULL
)
SELECT origin AS udid, min(reach.udid) AS group_udid, count(*) AS group_devices FROM reach GROUP BY origin
"""
