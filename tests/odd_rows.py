"""Small edge-case tables. All rows, including the malformed text, are synthetic test data."""

import random

from millrace.analysis.health import JOB_HEALTH_METRICS, STREAM_HEALTH_METRICS
from tests.builders import (
    START_MS,
    batch_report,
    deployment,
    job_sample,
    landed_file,
    load_run,
    record,
    sample,
    stream_sample,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    "<null>",
    "\\N",
    " padded ",
    'say "hi", ok',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "windows\r\nline\r",
    "tab\t",
    "#comment",
    'nul\0"\0',
    "\ufeffmark",
    "écran",
    "e\u0301cran",
    "\uffff",
    "😀",
]

STREAM_METRICS = [
    *STREAM_HEALTH_METRICS,
    *"read_bytes read_latency_ms read_success read_exceeded incoming_bytes write_exceeded".split(),
    *"put_bytes put_latency_ms put_successful put_failed put_throttled put_total".split(),
]
JOB_METRICS = [
    *JOB_HEALTH_METRICS,
    *"storage_read_bytes heap_driver heap_executor_1 heap_executor_2 cpu_driver cpu_executor_1 cpuless".split(),
    *"executors_active executors_needed stages_completed".split(),
]


def generate_tables():
    rng = random.Random(7)
    return {
        "stream_records": _generate_stream_records(rng),
        "device_events": generate_events(rng),
        "landed_files": _generate_landed_files(),
        "metric_samples": generate_metric_samples(rng),
        "deployments": [
            deployment("a", "job-a"),
            deployment("b", "job-b", shards=100_000),
            deployment("c", "job-a", workers=0, shards=0),
            deployment("idle", "job-idle", script="copy"),
        ],
        "load_runs": _generate_load_runs(rng),
        "batch_progress": _generate_batch_reports(rng),
        "dashboard_series": _generate_dashboard_series(),
    }


def generate_events(rng, count=400):
    boundary_times = [
        START_MS + slot * 1_800_000 + offset
        for slot in (0, 1, 2, 4, 5, 47, 48)
        for offset in (-1, 0, 1, 60_000)
    ]
    timestamps = [
        None,
        -1,
        0,
        START_MS // 1000,
        253_402_300_799_999,
        253_402_300_800_000,
        2**63 - 1,
        -(2**63),
        *boundary_times,
    ]
    sequence_ids = [
        None,
        "",
        "x1",
        " 7",
        "7\n",
        "-3",
        "٣",
        "9" * 18,
        "9" * 19,
        "65535",
        "65536",
        "200000",
        "007",
        "7",
        "8",
    ]
    event_types = [
        None,
        "",
        "error",
        "Error",
        "heartbeat",
        "playback",
        " playback",
        "testevent",
        "other",
        "a/b=c",
    ]
    rows = [
        {
            "eventid": rng.choice([*EDGE_CASE_STRINGS, *map(str, range(count))]),
            "eventtype": rng.choice(event_types),
            "udid": rng.choice([*EDGE_CASE_STRINGS, *["rig"] * 10]),
            "deviceclass": rng.choice([None, "", "tv"]),
            "firmware": rng.choice(EDGE_CASE_STRINGS),
            "apiversion": rng.choice(EDGE_CASE_STRINGS),
            "timestamp": rng.choice(timestamps),
            "ingestiontimestamp": rng.choice(timestamps),
            "sequenceid": rng.choice(sequence_ids),
            "userid": rng.randrange(40) if rng.random() < 0.06 else None,
            "hhid": rng.randrange(40) if rng.random() < 0.06 else None,
            "appdata": rng.choice([None, {}, {"name": ""}]),
            "event": rng.choice(
                [
                    None,
                    {
                        "action": rng.choice(EDGE_CASE_STRINGS),
                        "value": _random_edge_case_float(rng),
                    },
                ]
            ),
        }
        for _ in range(count)
    ]
    return [*rows, *rows[:20], {}, {}]


def generate_metric_samples(rng, count=12_000):
    def random_value(metric):
        if rng.random() < 0.05:
            return rng.choice([None, float("nan"), float("inf"), float("-inf")])
        if metric == "read_lag_ms":
            return rng.choice([*[0.0, 5_000.0, 20_000.0] * 3, 20_001.0, 90_000.0])
        return rng.choice([0.0, 0.0, 0.25, 0.5, 0.5, 1.0, 2.0, -3.0, 60_000.0, 2.0**27])

    rows = []
    for _ in range(count):
        minute = rng.choice([rng.randrange(40), 715 + rng.randrange(10)])
        second = minute * 60 + rng.choice([0, 30, 59.999999])
        name = rng.choice(["a", "a", "a", "b", "c", "A", "", None])
        if rng.random() < 0.6:
            metric = rng.choice([*STREAM_METRICS, "read_lag_ms"])
            extra_dims = rng.choice(
                [{}] * 8 + [{"shard": "1"}, {"shard": None}, {"name-": "x"}]
            )
            rows.append(
                stream_sample(name, metric, second, random_value(metric), **extra_dims)
            )
        else:
            metric = rng.choice(JOB_METRICS)
            extra_dims = rng.choice(
                [{}] * 6
                + [{"type": "count"}, {"type": None}, {"run_id": "r1"}, {"zone": "z"}]
            )
            rows.append(
                job_sample(
                    name and f"job-{name}",
                    metric,
                    second,
                    random_value(metric),
                    **extra_dims,
                )
            )
    reordered_dim_rows = [
        row | {"dims": dict(reversed(row["dims"].items()))} for row in rows[:300]
    ]
    unmatched_rows = [
        sample("stream", {}, "read_bytes", 0, 1.0),
        sample("host", {"name": "a"}, "read_bytes", 0, 1.0),
    ]
    other_namespace_rows = [
        row | {"namespace": row["namespace"].title()} for row in rows[:600]
    ]
    return [*rows, *reordered_dim_rows, *unmatched_rows, *other_namespace_rows]


def _random_edge_case_float(rng):
    return rng.choice(
        [None, 0.0, -0.0, 6.55, 1e-40, 3e38, float("nan"), float("inf"), float("-inf")]
    )


def _generate_stream_records(rng):
    tracks = [
        None,
        [],
        [None],
        "none",
        {"kind": "x"},
        [{"bitrates": [1, None, "2", 1.5, 2**63]}, 7, {"bitrates": 3}],
    ]
    wrong_type_track = {
        "kind": 5,
        "codec": {"name": "vx", "level": "4"},
        "bitrates": [],
    }
    tracks += [[wrong_type_track, {"codec": []}, {"bitrates": [9, 9]}]]
    payloads = [
        "",
        " \n",
        "plain text",
        "null",
        "12",
        "[{}]",
        "{}",
        "{}{}",
        '{"eventId":"cut',
        '\n {"udid":\r\n"d"}\t',
    ]
    payloads += [
        {"eventId": text, "eventType": "testevent", "apiVersion": text}
        for text in EDGE_CASE_STRINGS
    ]
    payloads += [{"event": {"tracks": value}, "tags": value} for value in tracks]
    payloads += [
        {"userId": value, "timestamp": 5}
        for value in (None, "12", 1.5, 2**63 - 1, 2**63, True, [], {})
    ]
    payloads += [{"event": value} for value in (None, "text", [])]
    payloads += [
        {"event": value}
        for value in ({"value": 3}, {"value": "NaN"}, {"action": {"a": [1]}})
    ]
    payloads += [
        {"EVENTID": "upper", "eventid": "lower", "USERID": 3, "AppData": {"name": 7}},
        {"eventId": None, "EventId": "ignored", "appData": "flat"},
        {
            "geo": {"zone": 1, "roaming": "yes", "grid": {"x": 2}},
            "sessionId": False,
            "rollout": {"arm": "b"},
        },
        {
            "geo": {"roaming": True, "grid": []},
            "a/b~c": {"": [[], {}, [0]]},
            "grids": [[1, 2], [], None, [3]],
        },
    ]
    partition_keys = ["rig", "rig", "", "😀", "\uffff"]
    return [
        record(
            seq_no * 3,
            payload,
            rng.randrange(3),
            rng.choice(partition_keys),
            rng.choice([0, 0.5, 1, 3600]),
        )
        for seq_no, payload in enumerate(payloads)
    ]


def _generate_landed_files():
    csv_text = (
        'eventid,userid,event.value,event.action\ne1,5,1.5,"a,""b""\nc"\ne1,guest,,""\n'
    )
    return [
        landed_file("a.csv", csv_text),
        landed_file("a-again.csv", csv_text),
        landed_file(
            "old.csv", "udid,unknown,eventid\n d ,x,null\n\nshort,x\nback\\,x,e2\n"
        ),
        landed_file("header.csv", "eventid,udid\n"),
        landed_file("empty.csv", ""),
    ]


def _generate_load_runs(rng):
    statuses = ["SUCCESS"] * 9 + ["FAIL"]
    runs = [
        load_run(
            name,
            rate,
            step * 150 + producer,
            step * 150 + 60,
            producer,
            rng.choice(statuses),
        )
        for name, producers in (
            ("a", [0, 1]),
            ("b", [2]),
            ("c", [3]),
            ("A", [4]),
            ("silent", [5]),
        )
        for step, rate in enumerate(range(-1000, 9000, 1000))
        for producer in producers
    ]
    spans_by_rate = {
        20_000: (60, 60),
        30_000: (500, 100),
        40_000: (-(10**9), 10**10),
        2**31 - 1: (0.5, 2000),
    }
    return [
        *runs,
        *runs[:5],
        *(
            load_run("a", rate, *span, p)
            for rate, span in spans_by_rate.items()
            for p in (8, 9)
        ),
    ]


def _generate_batch_reports(rng):
    reports = []
    for job_name, run_id, first_id in (
        ("j", "r2", 0),
        ("j", "r1", 2**14 - 20),
        ("k", "r1", 0),
    ):
        for index in range(150):
            start = index * 100 + rng.choice([0] * 8 + [-100, 30])
            total_ms = rng.choice([None, 0, 10_000, 10_001, 12_000, 15_000, 30_000])
            second, end = index // 2 * 20, index * 100 + 100
            reports.append(
                batch_report(
                    job_name, run_id, first_id + index, second, start, end, total_ms
                )
            )
    sampled = [report for report in reports if rng.random() > 0.05]
    constant_duration = [
        batch_report("steady", "r", index, index, 0, index, 700) for index in range(3)
    ]
    constant_size = [
        batch_report("same-size", "r", index, index, 0, 5, index) for index in range(3)
    ]
    missing_timing = batch_report("untimed", "r", 0, 0, 0, 5) | {"timing": None}
    decreasing_duration = [
        batch_report("falling", "r", index, index, 0, index, 900 - index)
        for index in range(3)
    ]
    return [
        *sampled,
        *sampled[:30],
        *constant_duration,
        *constant_size,
        *decreasing_duration,
        missing_timing,
        batch_report("instant", "r", 0, 0, 0, 5, 0),
    ]


def _generate_dashboard_series():
    definitions = [
        {
            "namespace": "job",
            "metric": "cpu_all",
            "metric_type": "gauge",
            "stat": "avg",
            "threshold": 0.5,
        },
        {
            "namespace": "job",
            "metric": "cpu_all",
            "metric_type": "count",
            "stat": "max",
        },
        {"namespace": "job", "metric": "cpu_all", "stat": "sum"},
        {
            "namespace": "stream",
            "metric": "read_bytes",
            "stat": "sum",
            "limit_per_s": 1000,
            "threshold": 0.0,
        },
        {
            "namespace": "stream",
            "metric": "read_bytes",
            "stat": "p99",
            "threshold": 0.0,
        },
        {
            "namespace": "stream",
            "metric": "put_failed",
            "stat": "max",
            "divisor_metric": "put_total",
            "threshold": 50,
        },
        {
            "namespace": "stream",
            "metric": "put_total",
            "stat": "sum",
            "divisor_metric": "put_total",
        },
        {"namespace": "host", "metric": "read_bytes", "stat": "sum"},
    ]
    return [
        {"series_id": index, "widget": f"w{index // 2}", **series}
        for index, series in enumerate(definitions)
    ]
