"""Helpers for field paths in nested schemas."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.types import ArrayType, DataType, StructField, StructType


class Leaf(NamedTuple):
    """A non-struct field and its path from the schema root."""

    path: tuple[str, ...]
    data_type: DataType

    @property
    def dotted(self) -> str:
        return ".".join(self.path)

    @property
    def sql(self) -> str:
        """The SQL expression that selects this field."""
        return ".".join(map(quoted, self.path))


def leaves(schema: StructType, parent_path: tuple[str, ...] = ()) -> list[Leaf]:
    """Return the leaf fields of ``schema``, depth first in schema order. Arrays and maps count as leaves."""
    leaf_fields = []
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            leaf_fields.extend(leaves(field.dataType, path))
        else:
            leaf_fields.append(Leaf(path, field.dataType))
    return leaf_fields


def rename_fields(data_type: DataType, rename: Callable[[str], str]) -> DataType:
    """Recursively rename the fields of ``data_type``. Casting a column to the result renames its fields by position."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(rename(f.name), rename_fields(f.dataType, rename))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(rename_fields(data_type.elementType, rename))
    return data_type


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots are not interpreted as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
