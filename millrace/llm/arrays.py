"""NumPy helpers for ragged arrays, represented as a flat array of values and an element count per row."""

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for all rows."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is faster than the hash table in ``np.unique`` for high-cardinality input."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + SPLITMIX_GAMMA
    for shift, multiplier in (30, SPLITMIX_MULTIPLIER_1), (27, SPLITMIX_MULTIPLIER_2):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_words(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (words[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * SPLITMIX_GAMMA
        )

    lengths = ends - starts
    hashes = hash_words(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_words = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_words)
    offset = 8 * concat_ranges(1, extra_words)
    hashes[long_spans] += np.add.reduceat(
        hash_words(starts[span_idx] + offset, lengths[span_idx] - offset),
        counts_to_offsets(extra_words)[:-1],
    )
    return hashes


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack each row's values as raw bytes, which are much cheaper for Spark to transfer than an array."""
    offsets = pa.array(
        counts_to_offsets(counts) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(values)]
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), width)
