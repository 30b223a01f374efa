"""DuckDB SQL that computes the expected output of the ingest and archive jobs directly from their input."""

from pyspark.sql.types import StringType

from millrace.functions.paths import Leaf
from millrace.plans.shared_sql import (
    IN_TIMESTAMP_RANGE,
    JSON_NODES_CTE,
    JSON_OBJECTS_CTE,
    VALID_RECORDS_CTE,
    json_length,
    build_event_select_list,
    payload_leaf,
)

VALID_EVENTS = f"WITH {VALID_RECORDS_CTE} SELECT {build_event_select_list(payload_leaf)} FROM valid"

LOAD_TEST_EVENTS = (
    f"{VALID_EVENTS} WHERE json_extract_string(payload, '$.eventType') = 'testevent'"
)

RECONCILED_EVENTS = f"""
SELECT eventtype, count(*) AS expected, count(*) AS landed, 0::BIGINT AS missing, 0::BIGINT AS surplus
FROM ({VALID_EVENTS}) GROUP BY 1
"""

COPIED_OBJECTS = f"""
WITH {JSON_OBJECTS_CTE}
SELECT payload ->> '$.eventId' AS eventid, payload ->> '$.eventType' AS eventtype, payload ->> '$.userId' AS userid,
       payload ->> '$.sessionId' AS sessionid, payload ->> '$.geo.zone' AS geo_zone,
       payload ->> '$.rollout.arm' AS rollout_arm,
       {json_length("json_extract(payload, '$.tags')")} AS tag_count,
       {json_length("json_extract(payload, '$.event.tracks')")} AS track_count
FROM objects
"""

RELATIONAL_TABLE_SIZES = f"""
WITH RECURSIVE {JSON_NODES_CTE},
shapes AS (
    SELECT path, count(DISTINCT if(kind IN ('OBJECT', 'ARRAY'), kind, 'scalar')) > 1 AS mixed
    FROM nodes WHERE kind <> 'NULL' GROUP BY path
),
elements AS (
    SELECT path, count(*) AS row_count, count(DISTINCT seq_no) AS records FROM nodes WHERE path LIKE '%[]' GROUP BY path
)
SELECT '$' AS table_path, count(*) AS row_count, count(*) AS records FROM objects HAVING count(*) > 0
UNION ALL
SELECT path[:-3], row_count, records FROM elements
WHERE NOT EXISTS (
    SELECT 1 FROM shapes
    WHERE mixed AND (starts_with(elements.path, shapes.path || '.') OR starts_with(elements.path, shapes.path || '[]'))
)
"""

EVENTS_PER_HOUR = f"""
WITH timed AS (
    SELECT timestamp, make_timestamp(CASE WHEN timestamp {IN_TIMESTAMP_RANGE} THEN timestamp * 1000 END) AS ts
    FROM device_events
)
SELECT year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day, hour(ts)::INT AS hour,
       count(*) AS events, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM timed GROUP BY 1, 2, 3, 4
"""

EVENTS_PER_ROUTE = """
SELECT CASE WHEN eventtype IN ('playback', 'error', 'testevent', 'signup') THEN eventtype ELSE 'other' END AS route,
       count(*) AS csv_rows, count(*) AS json_rows, count(DISTINCT eventid) AS event_ids
FROM device_events GROUP BY 1
"""

WATCHED_EVENTS = """
SELECT entry_index, eventtype, eventid, udid, timestamp, event.action AS event_action
FROM device_events
JOIN (VALUES (0, 'heartbeat'), (1, 'error'), (2, 'error'), (3, ' playback'), (4, 'signup'))
    AS entries(entry_index, eventtype) USING (eventtype)
"""

STORED_EVENTS = f"SELECT {build_event_select_list(lambda leaf: f'device_events.{leaf.dotted}')} FROM device_events"


def _csv_leaf(leaf: Leaf) -> str:
    header_name = ".".join((leaf.path[0].lower(), *leaf.path[1:]))
    field_expr = f"nullif(fields[list_position(names, '{header_name}')], '')"
    return (
        field_expr
        if isinstance(leaf.data_type, StringType)
        else f"try_cast({field_expr} AS {leaf.data_type.simpleString()})"
    )


LANDED_EVENTS = rf"""
WITH files AS (
    SELECT list_transform(
        regexp_extract_all(content, '((?:"[^"]*"|[^"\n])*)\n', 1),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        )
    ) AS lines
    FROM (SELECT DISTINCT content FROM landed_files)
),
records AS (SELECT lines[1] AS names, unnest(lines[2:]) AS fields FROM files)
SELECT {build_event_select_list(_csv_leaf)} FROM records WHERE len(fields) = len(names)
"""

FILES_PER_HOUR = """
WITH files AS (
    SELECT *, split_part(content, chr(10), 1) AS header, rtrim(content, chr(10)) = header AS is_empty,
           row_number() OVER (PARTITION BY content ORDER BY written_ts) > 1 AS seen_before
    FROM landed_files
)
SELECT date_trunc('hour', written_ts) AS hour_start, count(*) AS files, sum(strlen(content))::BIGINT AS bytes,
       count(DISTINCT header) AS layouts, count(*) FILTER (is_empty) AS empty_files,
       count(*) FILTER (seen_before AND NOT is_empty) AS replayed_files
FROM files GROUP BY 1
"""
