"""DataFrame steps that several corpus operators share."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

# A Bloom filter of 64-bit words. It stays selective up to tens of millions of keys, and harmless beyond.
FILTER_WORDS = 1 << 20


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return col("text").cast("string").alias("text")


def document_key(*more: str) -> Column:
    """What tells documents apart even if an id is null or used twice. Unlike a null id, it is equal to itself."""
    return struct(doc_id(), xxhash64(text(), *more).alias("digest")).alias("key")


def map_batches(
    frame: DataFrame,
    schema: str,
    function: Callable[..., Iterable[pa.RecordBatch]],
    *arguments: Any
) -> DataFrame:
    """Run ``function(batches, *arguments)`` over each partition. A worker hands spare memory back after each."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        yield from function(batches, *arguments)
        pa.default_memory_pool().release_unused()

    apply.__name__ = function.__name__.strip("_")
    return frame.mapInArrow(apply, schema)


def hash_sample(by: Column, wanted: int, available: Column | int) -> Column:
    """A condition that holds for about ``wanted`` of the ``available`` rows, and for the same ones on every run."""
    return pmod(xxhash64(by), greatest(lit(available), lit(1))) < wanted


def prefiltered_join(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Inner-join on ``key``. A filter of fixed size keeps most ``rows`` without a partner out of the shuffle."""
    word = pmod(xxhash64("key"), FILTER_WORDS).alias("word")
    bit = expr("shiftleft(1L, pmod(hash(key), 64))")
    words = wanted.groupBy(word).agg(bit_or(bit).alias("bits"))
    likely = (
        rows.select("*", word)
        .join(broadcast(words), "word")
        .filter(bit.bitwiseAND(col("bits")) != 0)
    )
    return likely.drop("word", "bits").join(wanted, "key")


def replicate_rows_by_key(docs: DataFrame, key: Column, picks: DataFrame) -> DataFrame:
    """For each row ``(key, times)`` of ``picks``, one row of ``docs`` with that key, that many times."""
    joined = docs.select(key, struct("*").alias("row")).join(
        picks.filter("times > 0"), "key"
    )
    once = joined.withColumn(
        "twin", row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("twin = 1")
    return once.select("row", explode(sequence(lit(1), "times"))).select("row.*")
