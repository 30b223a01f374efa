"""Split nested rows into flat tables: a root table, and a child table for each array at any depth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from millrace.functions.json_tables import ELEMENT, ROOT
from millrace.functions.paths import Leaf, leaves, quoted
from millrace.operators.flatten import require_distinct_names


def relationalize(
    df: DataFrame, keys: Sequence[str], separator: str = "."
) -> dict[str, DataFrame]:
    """The flat tables of ``frame`` by path: ``$`` for the root, else an array's, like ``event.tracks[].bitrates``.

    Structs are flattened, and each array is replaced by its length. Its elements become the rows of a child table,
    which starts with ``keys`` and a zero-based position for each array on the way: ``index_0``, ``index_1`` and so
    on. Those identify a row the same way on every run. An element that is no struct is in the column ``value``.

    Each table is its own lazy plan without a shuffle, so sibling arrays never multiply each other's rows and a
    table that is not used costs nothing.
    """
    data_schema = StructType([field for field in df.schema if field.name not in keys])
    paths = table_paths(data_schema)
    require_distinct_names(paths)
    root_df = df.selectExpr(
        *map(quoted, keys),
        f"struct({', '.join(map(quoted, data_schema.names))}) AS _node",
    )
    return dict(
        zip(paths, _tables(root_df, list(keys), data_schema, separator, depth=0))
    )


def table_paths(schema: StructType) -> list[str]:
    """Return the table paths for ``schema``, in the same order as :func:`relationalize`."""
    return [ROOT, *_array_paths(schema, ())]


def _array_paths(data_type: DataType, prefix: tuple[str, ...]) -> list[str]:
    paths = []
    for leaf in _get_leaf_fields(data_type):
        if isinstance(leaf.data_type, ArrayType):
            path = ".".join((*prefix, *leaf.path))
            paths += [path, *_array_paths(leaf.data_type.elementType, (f"{path}[]",))]
    return paths


def _tables(
    df: DataFrame, keys: list[str], data_type: DataType, separator: str, depth: int
) -> list[DataFrame]:
    """Recursively build the table for the ``_node`` column, followed by its child tables."""
    key_columns = list(map(quoted, keys))
    names, select_exprs, child_tables = [], [], []
    for leaf in _get_leaf_fields(data_type):
        value_expr = Leaf(("_node", *leaf.path), leaf.data_type).sql
        if isinstance(leaf.data_type, ArrayType):
            index = f"index_{depth}"
            exploded_df = df.selectExpr(
                *key_columns, f"posexplode({value_expr}) AS ({index}, _node)"
            )
            child_tables += _tables(
                exploded_df,
                [*keys, index],
                leaf.data_type.elementType,
                separator,
                depth + 1,
            )
            value_expr = f"array_size({value_expr})"
        names.append(separator.join(leaf.path) if leaf.path else ELEMENT)
        select_exprs.append(f"{value_expr} AS {quoted(names[-1])}")
    require_distinct_names([*keys, *names])
    return [df.selectExpr(*key_columns, *select_exprs), *child_tables]


def _get_leaf_fields(data_type: DataType) -> list[Leaf]:
    return (
        leaves(data_type)
        if isinstance(data_type, StructType)
        else [Leaf((), data_type)]
    )
