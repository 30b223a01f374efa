"""File formats configured for lossless write/read round trips."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, MapType, StructType

from millrace.functions.paths import quoted


@dataclass(frozen=True)
class Format:
    """A Spark file format and its options. If ``nested`` is False, nested columns are written as JSON strings."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    nested: bool = True

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return self._fitted(df).write.format(self.name).options(**self.options)

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._fitted(stream_df)
            .writeStream.format(self.name)
            .options(**self.options)
        )

    def reader(self, spark: SparkSession, schema: StructType | str) -> DataFrameReader:
        return (
            spark.read.format(self.name)
            .schema(schema)
            .options(**self.options, **self.read_options)
        )

    def _fitted(self, df: DataFrame) -> DataFrame:
        if self.nested:
            return df
        nested_columns = [
            f.name
            for f in df.schema
            if isinstance(f.dataType, (ArrayType, MapType, StructType))
        ]
        return df.withColumns({name: to_json(quoted(name)) for name in nested_columns})


# RFC 4180 with a header. Spark's defaults would trim whitespace and escape quotes with a backslash. Nulls are written
# as empty fields and empty strings as "". To distinguish them, the reader needs a nullValue absent from the data.
CSV = Format(
    "csv",
    options={
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={"multiLine": "true", "nullValue": uuid4().hex},
    nested=False,
)
JSON = Format("json")
TEXT = Format("text")
PARQUET = Format("parquet")
