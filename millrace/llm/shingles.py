"""Build word shingle sets, sorted in a corpus-wide order that puts frequent shingles last."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import frames
from millrace.llm.arrays import counts_to_offsets, run_start_mask
from millrace.llm.text import Words, slice_batches
from millrace.session import ARROW_BATCH_CONF, session_settings

# Width of a shingle hash. The higher bits store the shingle's frequency level, from 0 to MAX_LEVEL.
HASH_BITS = 58
MAX_LEVEL = 31

SKETCH_BITS = 22
COUNTING_BYTES = 4 << 20
MIN_DOC_FREQUENCY = 3


class Shingler(NamedTuple):
    """Extracts ``width``-word shingles from ASCII-lowercased text. A text with fewer words is a single shingle."""

    width: int
    levels: Broadcast | None = None

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles in ascending order, and the shingle count per text."""
        hashes, counts = Words(pc.ascii_lower(texts)).windows(self.width)
        shingles = (hashes >> (64 - HASH_BITS)).view(np.int64)
        if self.levels is not None:
            shingles |= (
                self.levels.value[_sketch_slots(shingles)].astype(np.int64) << HASH_BITS
            )
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], counts - np.diff(
            np.searchsorted(np.flatnonzero(~is_first), offsets)
        )


def fit_shingler(texts_df: DataFrame, width: int) -> Shingler:
    """Fit a :class:`Shingler` by estimating shingle frequencies over all of ``texts_df``.

    Shingles that repeat within a batch slice are counted in a sketch of ``2 ** SKETCH_BITS`` slots, which bounds the
    data collected and broadcast. Sketch errors only affect performance: the join is exact under any fixed order.
    """
    frequent_df = frames.map_batches(
        texts_df.select("text"),
        "slot long, texts long",
        _count_notable,
        Shingler(width),
    )
    with session_settings(texts_df.sparkSession, ARROW_BATCH_CONF):
        slot_counts = (
            frequent_df.groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
        )
    sketch = np.zeros(1 << SKETCH_BITS, np.float32)
    sketch[slot_counts["slot"].to_numpy()] = slot_counts["texts"].to_numpy()
    levels = (
        np.log2(1 + sketch / (1 + 2 * np.median(sketch)))
        .clip(max=MAX_LEVEL)
        .astype(np.uint8)
    )
    return Shingler(width, texts_df.sparkSession.sparkContext.broadcast(levels))


def _count_notable(
    batches: Iterator[pa.RecordBatch], shingler: Shingler
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, COUNTING_BYTES):
        shingles, doc_counts = np.unique(
            shingler.sets(batch["text"].unique())[0], return_counts=True
        )
        is_frequent = doc_counts >= MIN_DOC_FREQUENCY
        yield pa.record_batch(
            {
                "slot": _sketch_slots(shingles[is_frequent]),
                "texts": doc_counts[is_frequent],
            }
        )


def _sketch_slots(shingles: np.ndarray) -> np.ndarray:
    return shingles >> (HASH_BITS - SKETCH_BITS)
