"""Count vectors that summarize sets of hashes, using one byte per bucket to count its members.

The sum of the element-wise minima of two vectors is an upper bound on the size of their sets' intersection. Members
in excess of a saturated counter go into an extra overflow bucket, so the bound always holds.
"""

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import to_binary_array, counts_to_offsets, flatten_bytes

COARSE_BUCKETS = 128
MAX_COUNT = 255

# Counts much higher than this have too little relative variation to distinguish unrelated sets.
MEMBERS_PER_FINE_BUCKET = 8


def build_coarse_vectors(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a vector of ``COARSE_BUCKETS`` counts per set, so that all sets share one vector space."""
    return _count_by_bucket(hashes, sizes, np.full(len(sizes), COARSE_BUCKETS))


def build_fine_vectors(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build vectors whose length scales with set size. Lengths are powers of two, so any two vectors are comparable."""
    target_buckets = np.maximum(sizes / MEMBERS_PER_FINE_BUCKET, COARSE_BUCKETS)
    return _count_by_bucket(
        hashes, sizes, 1 << np.ceil(np.log2(target_buckets)).astype(np.int64)
    )


def to_points(vectors: pa.Array, sizes: pa.Array) -> np.ndarray:
    """Convert coarse vectors to matrix rows, appending the overflow count as the last column."""
    counts = flatten_bytes(vectors)[0].reshape(-1, COARSE_BUCKETS)
    return np.hstack(
        [counts, (sizes.to_numpy() - counts.sum(axis=1, dtype=np.int64))[:, None]],
        dtype=np.int32,
    )


def most_shared(vector: bytes, size: int, other_vector: bytes, other_size: int) -> int:
    """Return an upper bound on the intersection size, merging the longer vector's buckets to match the shorter one."""
    n_buckets = min(len(vector), len(other_vector))
    a, b = (
        np.frombuffer(v, np.uint8).reshape(-1, n_buckets).sum(axis=0, dtype=np.int64)
        for v in (vector, other_vector)
    )
    return np.minimum(a, b).sum() + min(size - a.sum(), other_size - b.sum())


def _count_by_bucket(
    hashes: np.ndarray, sizes: np.ndarray, n_buckets: np.ndarray
) -> pa.Array:
    offsets = counts_to_offsets(n_buckets)
    counts = np.bincount(
        np.repeat(offsets[:-1], sizes) + (hashes & np.repeat(n_buckets - 1, sizes)),
        minlength=offsets[-1],
    )
    return to_binary_array(counts.clip(max=MAX_COUNT).astype(np.uint8), n_buckets)
