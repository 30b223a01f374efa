"""Parse the small CSV files written by a frequently run job, using each file's own header.

Spark's CSV reader matches fields by position and silently repairs malformed quoting. Headers differ between job
versions, and malformed records must be quarantined, so this module splits the text with regular expressions instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    expr,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    transform,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from millrace.functions.paths import sql_string_literal, quoted

# RFC 4180. All quantifiers are possessive, so matching takes linear time and no stack, regardless of field length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
# If no well-formed record matches, consume the rest of the line, so that a stray quote corrupts only one line.
_NEXT_RECORD = rf"({_RECORD}|[^\n]*+)(?:\n|\z)"

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file into one row per record, with the columns of the flat ``schema`` followed by ``damage``.

    Missing columns, empty fields and unparseable numbers are null. ``damage`` is null for a valid record. For a
    malformed one it holds the ``file_path``, ``problem`` and ``record``, and the other columns should be ignored.
    """
    raw_exprs = (
        f"get(fields, positions[{index}]) AS {quoted(name)}"
        for index, name in enumerate(schema.names)
    )
    unquoted_exprs = (
        f"nullif({_unquote_field(quoted(name))}, '') AS {quoted(name)}"
        for name in schema.names
    )
    return (
        _split_records(files, schema)
        .selectExpr(
            *raw_exprs,
            "if(problem is null, null, struct(file_path, problem, record)) AS damage",
        )
        .selectExpr(*unquoted_exprs, "damage")
        .selectExpr(*map(_cast_field, schema), "damage")
    )


def _split_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Split each file into one row per non-empty ``record``, with its raw ``fields`` and any parsing ``problem``.

    ``positions`` holds the index in the file's header of each column of the flat ``schema``.
    """
    nonempty_lines = array_remove(regexp_extract_all("content", lit(_NEXT_RECORD)), "")
    lines = files.select("file_path", nonempty_lines.alias("lines"))
    header_names = expr(
        f"transform({_extract_fields('get(lines, 0)')}, name -> {_unquote_field('name')})"
    )
    positions = transform(
        lit(schema.names), lambda name: (array_position("names", name) - 1).cast("int")
    )
    with_header = lines.withColumn("names", header_names).withColumns(
        {"positions": positions, "width": size("names")}
    )
    records = with_header.select(
        "file_path",
        "positions",
        "width",
        posexplode_outer("lines").alias("line", "record"),
    )

    with_fields = records.filter(col("line") > 0).withColumn(
        "fields", expr(_extract_fields("record"))
    )
    problem = when(~col("record").rlike(rf"\A{_RECORD}\z"), "broken_quoting")
    problem = problem.when(size("fields") != col("width"), "wrong_field_count")
    return with_fields.select(
        "file_path", "record", "fields", "positions", problem.alias("problem")
    )


def _extract_fields(record: str) -> str:
    return f"regexp_extract_all(concat({record}, ','), {sql_string_literal(f'({_FIELD}),')})"


def _unquote_field(field: str) -> str:
    return f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _cast_field(field: StructField) -> str:
    column = quoted(field.name)
    cast_expr = f"try_cast({column} AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, IntegralType):
        cast_expr = (
            f"if({column} rlike {sql_string_literal(_INTEGER)}, {cast_expr}, null)"
        )
    elif isinstance(field.dataType, FractionalType):
        cast_expr = f"if({column} rlike {sql_string_literal(_DECIMAL)} and abs({cast_expr}) < double('inf'), {cast_expr}, null)"
    return f"{cast_expr} AS {column}"
