"""Parse the text logs in which producer hosts record their ramp settings and each step of a load test."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    get,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    transform,
    try_to_timestamp,
    when,
    xxhash64,
)

from millrace.schema import TABLE_SCHEMAS

# An entry runs from its status line to the next one. Its arguments are the stream, the region, the planned duration in
# seconds and the rate in records per second.
_BEFORE_ENTRY = r"(?m)^(?=Status:)"
_ARGUMENTS = r"(?m)^Args: +(\S+) +(\S+) +(-?\d+) +(-?\d+)\s*$"
_RAMP_SETTINGS = ("PRODUCER_RPS_MIN", "PRODUCER_RPS_MAX", "PRODUCER_RPS_STEP")

# Output formats of the date command in the C, American and British locales, without the weekday and time zone.
_TIMESTAMP_FORMATS = (
    "MMM d HH:mm:ss yyyy",
    "MMM d hh:mm:ss a yyyy",
    "d MMM yyyy hh:mm:ss a",
    "d MMM HH:mm:ss yyyy",
    "d MMM yyyy HH:mm:ss",
)
_ZONE = r" ([A-Z]{3,5}|[+-]\d\d(?::?\d\d)?)(?= \d{4}$|$)"


def parse_entries(logs: DataFrame) -> DataFrame:
    """Parse each log's ``content`` into one row per entry, with the ``load_runs`` columns and any parsing ``problem``.

    ``problem`` names the first missing or unparseable field, as in the last entry of a truncated log, and ``entry``
    then holds the raw text. Without a ``producer`` column, each ``file_path`` is treated as one producer.
    """

    def extract_argument(position: int) -> Column:
        return _extract_first_match(col("entry"), _ARGUMENTS, position)

    def extract_value(label: str) -> Column:
        return _extract_first_match(col("entry"), rf"(?m)^{label}: *(.*\S)")

    entries = _ensure_producer_column(logs).select(
        "producer", explode(split("content", _BEFORE_ENTRY)).alias("entry")
    )
    runs = entries.filter(
        col("entry").rlike(r"(?m)^(?:Status|Args|Start Time|End Time):")
    ).select(
        "producer",
        extract_argument(1).alias("stream_name"),
        extract_argument(2).alias("region"),
        extract_argument(3).try_cast("int").alias("duration_s"),
        extract_argument(4).try_cast("int").alias("rate"),
        extract_value("Status").alias("status"),
        _parse_timestamp(extract_value("Start Time")).alias("start_ts"),
        _parse_timestamp(extract_value("End Time")).alias("end_ts"),
        "entry",
    )
    problem = (
        when(
            isnull("status") | (regexp_count("entry", lit("(?m)^Args:")) > 1), "status"
        )
        .when(isnull("duration_s") | isnull("rate"), "arguments")
        .when(isnull("start_ts"), "start_time")
        .when(isnull("end_ts"), "end_time")
    )
    return runs.withColumns(
        {"problem": problem, "entry": when(problem.isNotNull(), col("entry"))}
    )


def select_valid_runs(entries: DataFrame) -> DataFrame:
    """Return the successfully parsed entries with the ``load_runs`` schema."""
    return entries.filter(isnull("problem")).select(TABLE_SCHEMAS["load_runs"].names)


def parse_planned_steps(logs: DataFrame) -> DataFrame:
    """Parse the log headers into each stream's planned ramp steps, with ``rate`` and ``planned_producers``.

    A header applies to the stream of the next entry. It is ignored if no entry follows, min > max, or step <= 0.
    """
    trial = col("trial")
    trials = _ensure_producer_column(logs).withColumn(
        "trial", explode(split("content", f"(?m)^(?={_RAMP_SETTINGS[0]}=)"))
    )
    min_rate, max_rate, step = (
        _extract_first_match(trial, rf"(?m)^{name}=(-?\d+)").try_cast("int")
        for name in _RAMP_SETTINGS
    )
    rates = explode(
        when((min_rate <= max_rate) & (step > 0), sequence(min_rate, max_rate, step))
    )
    steps = trials.select(
        "producer",
        _extract_first_match(trial, _ARGUMENTS).alias("stream_name"),
        rates.alias("rate"),
    ).dropna()
    return steps.groupBy("stream_name", "rate").agg(
        count_distinct("producer").alias("planned_producers")
    )


def _ensure_producer_column(logs: DataFrame) -> DataFrame:
    return (
        logs
        if "producer" in logs.columns
        else logs.withColumn("producer", xxhash64("file_path"))
    )


def _extract_first_match(text: Column, pattern: str, group: int = 1) -> Column:
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def _parse_timestamp(raw_timestamp: Column) -> Column:
    """Parse ``date`` output, moving the time zone to the end so that zone names and offsets each need one pattern."""

    def try_formats(text: Column) -> Column:
        formats = (
            f"{base_format} {zone_format}"
            for base_format in _TIMESTAMP_FORMATS
            for zone_format in ("X", "z")
        )
        return coalesce(*(try_to_timestamp(text, lit(fmt)) for fmt in formats))

    normalized = regexp_replace(raw_timestamp, r"^\p{L}+,? +|(?<= ) +", "")
    return transform(
        array(regexp_replace(normalized, f"{_ZONE}(.*)", "$2 $1")), try_formats
    )[0]
