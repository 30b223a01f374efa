"""Pack documents into training sequences along a space-filling curve, so similar documents share a context window."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from millrace.llm import frames
from millrace.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    splitmix64,
    parent_indices,
    concat_ranges,
)
from millrace.llm.hilbert import hilbert_keys
from millrace.llm.text import slice_batches
from millrace.llm.tokenizer import ENCODING_BYTES, Encoder, broadcast_tokenizer
from millrace.operators.running import AggregateSpec, with_running
from millrace.session import truncate_lineage

FEATURES = 512
DIMENSIONS = 4
GRID_BITS = 10

# Number of salt buckets per grid cell. Salting lets a range boundary fall inside a group of duplicate documents.
# A salted key has 52 bits, so a double represents it exactly.
LOTS = 4096
RANGES_PER_PARTITION = 8
SAMPLES_PER_RANGE = 20

ID_TYPE = np.dtype("<u4")
ENCODED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, doc_position long, ids binary"
)


def pack_by_hilbert_order(
    docs: DataFrame,
    sequence_length: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them into fixed-length sequences; only the last may be shorter.

    Each document is encoded once and terminated with ``end_id``. Its hashed token counts are projected to a few
    dimensions and mapped to a Hilbert ``curve_key``. Documents are range-sorted by that key and concatenated. Each
    range is offset by the preceding token count, so the layout is independent of partitioning and wastes no padding.

    The result has one row per document piece: its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text encodes to just ``end_id``, and long texts span multiple sequences. Ties on the curve key are
    broken by a hash of the id, then by id. All rows are packed, including duplicates and rows with null ids;
    ``doc_position``, the document's global token offset, distinguishes duplicates. Other columns are ignored, and
    empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_str(tokenizer.value).get_vocab().values()
    )
    stored_type = np.min_scalar_type(max_token_id).newbyteorder("<")

    texts = docs.select(frames.doc_id(), frames.text())
    encoded = truncate_lineage(
        frames.map_batches(
            texts, ENCODED_SCHEMA, _encode, tokenizer, end_id, stored_type
        )
    )
    salted = encoded.withColumn(
        "place", (col("curve_key") * LOTS + pmod(F.hash("doc_id"), LOTS)).cast("double")
    )
    aggregates = {"doc_position": AggregateSpec(F.sum, col("doc_tokens"))}
    docs_with_offsets = with_running(
        _with_range_ids(salted),
        [],
        ["place", "doc_id", "ids"],
        col("range"),
        aggregates,
    )
    return frames.map_batches(
        docs_with_offsets.drop("place", "range"),
        PIECES_SCHEMA,
        _cut,
        sequence_length,
        stored_type,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``n_tokens``, and per-piece ``doc_ids`` and ``offsets``.

    A sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )


def _with_range_ids(df: DataFrame) -> DataFrame:
    """Bucket rows into ranges of the salted curve key. The sampled boundaries affect only load balancing, not results."""
    target_ranges = RANGES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(1.0, target_ranges * SAMPLES_PER_RANGE / max(df.count(), 1))
    sample = np.sort(
        df.select("place").sample(fraction, seed=0).toArrow()["place"].to_numpy()
    )
    splits = [-np.inf, -1.0, *np.unique(sample[::SAMPLES_PER_RANGE]).tolist(), np.inf]
    return Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(df)


def _encode(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    stored_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer.value)
    for batch in slice_batches(batches, ENCODING_BYTES):
        token_ids, token_counts = encoder.ids(batch["text"])
        terminated_ids = np.insert(
            token_ids.astype(stored_type), counts_to_offsets(token_counts)[1:], end_id
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": _compute_curve_keys(token_ids, token_counts),
                "doc_tokens": token_counts + 1,
                "ids": to_binary_array(terminated_ids, token_counts + 1),
            }
        )


def _compute_curve_keys(token_ids: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from a random projection of its hashed token frequencies.

    Random sign projections of unit vectors are roughly N(0, 1), so a logistic function spreads them over the grid.
    """
    token_to_feature = (
        splitmix64(np.arange(token_ids.max(initial=0) + 1)) % FEATURES
    ).astype(np.int16)
    flat_indices = (
        np.repeat(np.arange(len(token_counts)) * FEATURES, token_counts)
        + token_to_feature[token_ids]
    )
    frequencies = np.bincount(
        flat_indices, minlength=len(token_counts) * FEATURES
    ).reshape(-1, FEATURES)
    unit_vectors = np.sqrt(frequencies / np.maximum(token_counts, 1)[:, None])
    projection = np.where(
        splitmix64(np.arange(FEATURES * DIMENSIONS)) >> 63, 1.0, -1.0
    ).reshape(FEATURES, DIMENSIONS)
    grid_coords = ((1 << GRID_BITS) - 1) / (
        1 + np.exp(-1.7 * (unit_vectors @ projection))
    )
    return hilbert_keys(grid_coords.astype(np.int64), GRID_BITS)


def _cut(
    batches: Iterator[pa.RecordBatch], sequence_length: int, stored_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, column="ids"):
        doc_begin = batch["doc_position"].fill_null(0).to_numpy()
        doc_end = doc_begin + batch["doc_tokens"].to_numpy()
        first_sequence = doc_begin // sequence_length
        piece_counts = (doc_end - 1) // sequence_length - first_sequence + 1
        doc_indices = parent_indices(piece_counts)
        sequence_ids = concat_ranges(first_sequence, piece_counts)
        piece_begin = np.maximum(doc_begin[doc_indices], sequence_ids * sequence_length)
        length = (
            np.minimum(doc_end[doc_indices], (sequence_ids + 1) * sequence_length)
            - piece_begin
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_begin - doc_begin[doc_indices],
                "length": length,
                "doc_tokens": batch["doc_tokens"].take(doc_indices),
                "sequence_id": sequence_ids,
                "offset": piece_begin % sequence_length,
                "curve_key": batch["curve_key"].take(doc_indices),
                "doc_position": doc_begin[doc_indices],
                "ids": to_binary_array(
                    flatten_bytes(batch["ids"])[0].view(stored_type).astype(ID_TYPE),
                    length,
                ),
            }
        )
