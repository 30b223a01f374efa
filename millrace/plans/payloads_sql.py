"""DuckDB SQL equivalents of the payload queries."""

from millrace.plans.shared_sql import (
    JSON_NODES_CTE,
    JSON_OBJECTS_CTE,
    STRUCT_KEYS,
    VALID_RECORDS_CTE,
    json_integer,
    json_length,
    json_number,
)
from millrace.schema import EVENT_SCHEMA

_STRUCTS = "".join(
    f", ('{name}', '/{name}', {keys})" for name, keys in STRUCT_KEYS.items()
)

_UNDECLARED_KEYS_CTE = f"""
places(parent, pointer, declared) AS (VALUES ('$', '', {EVENT_SCHEMA.names}){_STRUCTS}),
present AS (
    SELECT seq_no, partition_key, arrival_ts, parent, pointer, declared,
           unnest(list_distinct(json_keys(payload, if(parent = '$', '$', pointer)))) AS key_name
    FROM objects, places
),
undeclared AS (SELECT * FROM present WHERE NOT list_contains(declared, key_name))"""

_TRACKS_CTE = f"""{JSON_OBJECTS_CTE},
track_lists AS (SELECT seq_no, json_extract(payload, '$.event.tracks[*]') AS items FROM objects),
tracks AS (
    SELECT seq_no, generate_subscripts(items, 1)::INT - 1 AS track_index, unnest(items) AS track FROM track_lists
)"""

VALIDATION_RESULTS = rf"""
WITH {VALID_RECORDS_CTE}
SELECT seq_no, records.shard, strlen(records.payload) AS payload_bytes,
       CASE WHEN regexp_full_match(records.payload, '[ \t\n\r]*') THEN 'blank'
            WHEN NOT json_valid(records.payload) THEN 'malformed'
            WHEN judged.payload IS NULL THEN 'not_object'
            WHEN bad_fields IS NOT NULL THEN 'wrong_type'
            ELSE 'ok' END AS verdict,
       bad_fields
FROM stream_records AS records LEFT JOIN judged USING (seq_no)
"""


def _extract_case_insensitive(key: str) -> str:
    fallback_key_expr = (
        f"list_min(list_filter(keys, lambda key: lower(key) = '{key.lower()}'))"
    )
    return f"json_extract(payload, '/' || if(list_contains(keys, '{key}'), '{key}', {fallback_key_expr}))"


CASE_NORMALIZED_EVENTS = f"""
WITH {JSON_OBJECTS_CTE}, keyed AS (SELECT *, list_distinct(json_keys(payload)) AS keys FROM objects)
SELECT seq_no, {_extract_case_insensitive("eventId")} ->> '$' AS eventid, {_extract_case_insensitive("eventType")} ->> '$' AS eventtype,
       {_extract_case_insensitive("udid")} ->> '$' AS udid, {_extract_case_insensitive("deviceBrand")} ->> '$' AS devicebrand,
       {_extract_case_insensitive("appData")} ->> '$.name' AS appdata_name, {json_integer(_extract_case_insensitive("userId"))} AS userid,
       len(list_filter(keys, lambda key: list_contains({[name.lower() for name in EVENT_SCHEMA.names]}, lower(key))
                                         AND NOT list_contains({EVENT_SCHEMA.names}, key)))::INT AS respelled
FROM keyed
"""

FIRST_EVENTS = f"""
WITH {VALID_RECORDS_CTE}
SELECT seq_no, payload ->> '$.eventId' AS eventid, payload ->> '$.eventType' AS eventtype, payload ->> '$.udid' AS udid,
       (payload ->> '$.timestamp')::BIGINT AS timestamp, payload ->> '$.event.action' AS event_action
FROM valid ORDER BY seq_no LIMIT 3
"""

PATH_PROFILE = f"""
WITH RECURSIVE {JSON_NODES_CTE}
SELECT path,
       CASE WHEN bool_and(kind = 'NULL') THEN 'null'
            WHEN bool_and(kind IN ('NULL', 'OBJECT')) THEN 'struct'
            WHEN bool_and(kind IN ('NULL', 'ARRAY')) THEN 'array'
            WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
            WHEN bool_and(kind = 'NULL' OR ({json_integer("node")}) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string' END AS merged_type,
       count(DISTINCT seq_no) AS records, count(*) FILTER (kind <> 'NULL') AS filled_values
FROM nodes GROUP BY path
"""

SCHEMA_DRIFT = f"""
WITH {JSON_OBJECTS_CTE}, {_UNDECLARED_KEYS_CTE}
SELECT parent, key_name,
       if(list_contains(list_transform(declared, lambda key: lower(key)), lower(key_name)),
          'case_variant', 'new') AS kind,
       count(*) AS records, count(DISTINCT partition_key) AS devices,
       min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen
FROM undeclared GROUP BY 1, 2, 3
"""

UNDECLARED_LEAVES = f"""
WITH RECURSIVE {JSON_NODES_CTE}, {_UNDECLARED_KEYS_CTE}
SELECT seq_no, nodes.pointer,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       CASE WHEN kind IN ('VARCHAR', 'BOOLEAN') THEN node ->> '$' END AS text_value,
       {json_number("node")} AS number_value
FROM nodes JOIN undeclared USING (seq_no)
WHERE starts_with(
        nodes.pointer || '/', undeclared.pointer || '/' || replace(replace(key_name, '~', '~0'), '/', '~1') || '/')
  AND (kind NOT IN ('OBJECT', 'ARRAY') OR node::VARCHAR IN ('{{}}', '[]'))
"""

SESSION_ROOTS = f"""
WITH {JSON_OBJECTS_CTE}
SELECT seq_no, payload ->> '$.eventId' AS eventid, payload ->> '$.sessionId' AS sessionid,
       payload ->> '$.geo.zone' AS geo_zone,
       CASE WHEN json_type(payload, '$.geo.roaming') = 'BOOLEAN' THEN (payload ->> '$.geo.roaming') = 'true' END
           AS geo_roaming,
       {json_number("json_extract(payload, '$.geo.grid.x')")} AS geo_grid_x,
       {json_length("json_extract(payload, '$.tags')")} AS tags,
       {json_length("json_extract(payload, '$.event.tracks')")} AS event_tracks
FROM objects
"""

TRACKS = f"""
WITH {_TRACKS_CTE}
SELECT seq_no, track_index, track ->> '$.kind' AS kind, track ->> '$.codec.name' AS codec_name,
       {json_integer("json_extract(track, '$.codec.level')")} AS codec_level,
       {json_length("json_extract(track, '$.bitrates')")} AS bitrates
FROM tracks
"""

TRACK_BITRATES = f"""
WITH {_TRACKS_CTE},
bitrate_lists AS (SELECT seq_no, track_index, json_extract(track, '$.bitrates[*]') AS items FROM tracks),
bitrates AS (
    SELECT seq_no, track_index, generate_subscripts(items, 1)::INT - 1 AS bitrate_index, unnest(items) AS item
    FROM bitrate_lists
)
SELECT seq_no, track_index, bitrate_index, {json_integer("item")} AS bitrate FROM bitrates
"""
