"""The command line: ``python -m millrace <command> --help``."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace import archive
from millrace.analysis.dashboard import publish_dashboard
from millrace.analysis.payloads import validate
from millrace.limits import LAG_LIMIT_MS
from millrace.plans import health, payloads, traffic, trials, widgets
from millrace.plans.support import discover_queries
from millrace.schema import EVENT_SCHEMA, TABLE_SCHEMAS
from millrace.session import build_session
from millrace.sinks.tables import KEY_BUCKETS, Table
from millrace.sources import catalog
from millrace.sources.producer_logs import (
    parse_planned_steps,
    parse_entries,
    select_valid_runs,
)
from millrace.sources.tables import read_tables
from millrace.sources.text_files import read_text_files
from millrace.streaming import alarms, dedup, inferred, ingest, live, raw
from millrace.streaming.job import EARLIEST, LATEST, JobSettings

SUMMARIES = {
    "metric-rollup": live.SeriesRollup,
    "throttle-windows": live.ThrottleWindows,
    "event-counts": live.EventCounts,
    "device-state": live.DeviceState,
    "device-sessions": live.DeviceSessions,
}

REPORTS = discover_queries(health, payloads, traffic, trials, widgets)

# Events as JSON lines: as clients spell them, and as the copy job writes them.
JSON_LAYOUTS = {
    "sent_json": EVENT_SCHEMA,
    "copied_json": TABLE_SCHEMAS["device_events"],
}

Settings = TypeVar("Settings")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or build_session(getattr(args, "name", args.command))
    if getattr(args, "location", None):
        _register(spark, args)
    outcome = args.run(spark, args)
    if isinstance(outcome, StreamingQuery):
        outcome.awaitTermination()


def _register(spark: SparkSession, args: Namespace) -> None:
    if args.layout in JSON_LAYOUTS:
        catalog.register_events(
            spark, args.table, args.location, JSON_LAYOUTS[args.layout]
        )
    else:
        catalog.register_parquet_table(spark, args.table, args.location, args.layout)


def _flatten(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Flatten every event of a stream and land it as CSV."""
    return ingest.start_flatten(
        spark,
        _settings_from_args(JobSettings, args),
        _settings_from_args(ingest.IngestOptions, args),
    )


def _route(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Flatten the events of the listed types and land them as CSV."""
    return ingest.start_route(
        spark,
        _settings_from_args(JobSettings, args),
        args.event_types,
        _settings_from_args(ingest.IngestOptions, args),
    )


def _copy(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Land a stream as nested JSON."""
    return ingest.start_copy(
        spark,
        _settings_from_args(JobSettings, args),
        args.infer_schema,
        _settings_from_args(ingest.IngestOptions, args),
    )


def _fan_out(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Land a stream as a CSV folder per event type and as one nested JSON copy."""
    return ingest.start_fan_out(
        spark,
        _settings_from_args(JobSettings, args),
        args.routes,
        _settings_from_args(ingest.IngestOptions, args),
    )


def _relationalize(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Land a stream of unknown shape as a root table and a child table per array."""
    return inferred.start_relationalize(spark, _settings_from_args(JobSettings, args))


def _raw_copy(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Land raw records unchanged."""
    return raw.start_raw_copy(spark, _settings_from_args(JobSettings, args))


def _dedup(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Land one copy of each event."""
    return dedup.start_dedup(spark, _settings_from_args(JobSettings, args))


def _lag_alarms(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep a table of raised and cleared lag alarms current."""
    return alarms.start_lag_alarms(
        spark, _settings_from_args(JobSettings, args), args.lag_limit_ms
    )


def _summarize(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep a summary of samples or events current."""
    table = SUMMARIES[args.summary](spark, args.output, key_buckets=args.key_buckets)
    return live.start_incremental_merge(_settings_from_args(JobSettings, args), table)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Give each stored raw record a verdict, and quarantine the bad ones."""
    schema = catalog.declared_payload_schema(spark, args.table) or EVENT_SCHEMA
    validate(
        catalog.read_catalog_table(spark, args.table), args.output, schema
    ).groupBy("verdict").count().show()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Flatten a stored table in one batch run."""
    archive.backfill(
        catalog.read_catalog_table(spark, args.table), args.output, args.separator
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of small CSV files into one typed table."""
    archive.compact_csv(read_text_files(spark, args.folder), args.output)


def _import_runs(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of producer logs, one per host, into a new Parquet table of load runs.

    Entries that cannot be read go, with the reason, to its subfolder _unreadable, and the announced ramps to _plan.
    """
    logs = read_text_files(spark, args.folder)
    entries = parse_entries(logs)
    select_valid_runs(entries).write.parquet(args.output)
    entries.select("producer", "problem", "entry").dropna().write.parquet(
        f"{args.output}/_unreadable/entries"
    )
    parse_planned_steps(logs).write.parquet(f"{args.output}/_plan/steps")


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the lines of all health widgets to one table."""
    samples, series = read_tables(
        spark, args.data_dir, "metric_samples", "dashboard_series"
    )
    publish_dashboard(samples, series, args.output, args.jobs, args.streams)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries, and show its first rows or store all of them."""
    result = REPORTS[args.query](spark, args.data_dir)
    if args.output:
        Table(spark, args.output).replace(result)
    else:
        result.show(truncate=False)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="millrace")
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(run: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name,
            parents=parents,
            help=run.__doc__.splitlines()[0],
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        return added

    source = _source_arguments()
    job = _job_arguments()
    options = _ingest_arguments()
    command(_flatten, source, job, options)
    command(_route, source, job, options).add_argument(
        "--event-types", required=True, help="comma-separated"
    )
    command(_copy, source, job, options).add_argument(
        "--infer-schema", action="store_true"
    )
    command(_fan_out, source, job, options).add_argument(
        "--routes", nargs="+", required=True, metavar="TYPE"
    )
    for run in (_relationalize, _raw_copy, _dedup):
        command(run, source, job)
    command(_lag_alarms, source, job).add_argument(
        "--lag-limit-ms", type=float, default=LAG_LIMIT_MS
    )
    summarize = command(_summarize, source, job)
    summarize.add_argument("summary", choices=SUMMARIES)
    summarize.add_argument(
        "--key-buckets",
        type=int,
        default=KEY_BUCKETS,
        metavar="N",
        help="of a new device summary",
    )
    command(_validate, source)
    command(_backfill, source).add_argument("--separator", default="_")

    for run in (_compact, _import_runs):
        from_folder = command(run)
        from_folder.add_argument("folder")
        from_folder.add_argument("--output", required=True)
    dashboard = command(_dashboard)
    dashboard.add_argument("data_dir")
    dashboard.add_argument("--output", required=True)
    dashboard.add_argument("--jobs", nargs="*", metavar="NAME", help="default: all")
    dashboard.add_argument("--streams", nargs="*", metavar="NAME", help="default: all")
    report = command(_report)
    report.formatter_class = RawDescriptionHelpFormatter
    report.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in REPORTS.items()
    )
    report.add_argument(
        "query", choices=REPORTS, metavar="query", help="one of those below"
    )
    report.add_argument("data_dir")
    report.add_argument("--output")
    return parser


def _source_arguments() -> ArgumentParser:
    group = ArgumentParser(add_help=False)
    group.add_argument("--table", required=True, help="the catalog table to read")
    group.add_argument("--location", help="register the table over this folder first")
    group.add_argument(
        "--layout",
        choices=["stream_records", "device_events", "metric_samples", *JSON_LAYOUTS],
        default="stream_records",
        help="what that folder holds: one of the Parquet tables, or JSON lines as sent or as copied",
    )
    group.add_argument("--output", required=True)
    return group


def _job_arguments() -> ArgumentParser:
    group = ArgumentParser(add_help=False)
    group.add_argument("--name", required=True, help="the job's name")
    group.add_argument("--checkpoint", required=True)
    group.add_argument(
        "--start",
        choices=[EARLIEST, LATEST],
        help=f"of a new job; default: {JobSettings.start}",
    )
    group.add_argument(
        "--interval", help=f"between batches; default: {JobSettings.interval}"
    )
    group.add_argument(
        "--once", action="store_true", help="work off what is waiting, then stop"
    )
    for cap in (
        "--max-files-per-batch",
        "--max-bytes-per-batch",
        "--max-records-per-shard",
    ):
        group.add_argument(cap, type=int, metavar="N")
    group.add_argument(
        "--source-option",
        dest="source_options",
        action="append",
        nargs=2,
        metavar=("KEY", "VALUE"),
    )
    return group


def _ingest_arguments() -> ArgumentParser:
    group = ArgumentParser(add_help=False)
    group.add_argument(
        "--partition-keys",
        nargs="+",
        metavar="KEY",
        help="columns, or year, month, day and hour",
    )
    group.add_argument(
        "--any-key-case",
        action="store_true",
        help="match top-level keys in any letter case",
    )
    group.add_argument(
        "--report-progress",
        action="store_true",
        help="store each batch's reads, writes and duration",
    )
    group.add_argument(
        "--commit-log",
        action="store_true",
        help="list finished files in a log instead of moving them",
    )
    group.add_argument(
        "--show-batches",
        action="store_true",
        help="print each batch's schema and three rows",
    )
    return group


def _settings_from_args(settings: type[Settings], args: Namespace) -> Settings:
    """Fill a dataclass from the arguments of the same names, leaving its defaults where none was given."""
    given = {field.name: getattr(args, field.name) for field in fields(settings)}
    return settings(
        **{name: value for name, value in given.items() if value is not None}
    )
