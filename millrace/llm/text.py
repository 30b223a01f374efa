"""Vectorized extraction of words, lines and word n-grams from Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    SPLITMIX_GAMMA,
    counts_to_offsets,
    flatten_bytes,
    hash_spans,
    splitmix64,
    concat_ranges,
    run_start_mask,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096

TAB, LINE_FEED, CARRIAGE_RETURN, SPACE = b"\t\n\r "


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, so a task's working memory scales with ``max_bytes`` plus one full text."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(),
            max_bytes // SLICE_ROWS,
        )
        slice_starts = np.flatnonzero(
            run_start_mask(counts_to_offsets(sizes)[:-1] // max_bytes)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and text offsets, with a newline after each text to keep them separate."""
    data, offsets = flatten_bytes(texts)
    return np.insert(data, offsets[1:], LINE_FEED), offsets + np.arange(len(offsets))


class Lines(NamedTuple):
    """Parallel arrays of each line's text index, zero-based line number within that text, and byte span."""

    text: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Words:
    """The matches of ``WORD_PATTERN`` in each text, as byte spans of ``data``. Null texts have no words."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = to_newline_terminated_bytes(texts)
        is_whitespace = (self.data == SPACE) | (
            (self.data >= TAB) & (self.data <= CARRIAGE_RETURN)
        )
        word_bounds = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts = word_bounds[::2].copy()
        self.ends = word_bounds[1::2].copy()
        self.counts = self.per_text(self.starts)

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte ``positions`` that fall in each text. ``positions`` must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def lines(self, trimmed: bool = False) -> Lines:
        """Return the non-blank lines, excluding leading and trailing whitespace if ``trimmed`` is set."""
        newlines = np.flatnonzero(self.data == LINE_FEED)
        starts = np.concatenate([[0], newlines + 1])
        first_word = np.searchsorted(self.starts, starts)
        non_blank = np.flatnonzero(np.diff(first_word))
        text_idx = np.searchsorted(self.bounds, starts[non_blank], "right") - 1
        line_no = non_blank - np.searchsorted(starts, self.bounds)[text_idx]
        if trimmed:
            return Lines(
                text_idx,
                line_no,
                self.starts[first_word[non_blank]],
                self.ends[first_word[non_blank + 1] - 1],
            )
        return Lines(text_idx, line_no, starts[non_blank], newlines[non_blank])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each ``width``-word n-gram, and the count per text. A shorter text is a single n-gram."""
        offsets = counts_to_offsets(self.counts + width - 1)
        padded_hashes = np.zeros(offsets[-1] + width - 1, np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], self.counts)] = hash_spans(
            self.data, self.starts, self.ends
        )
        ngram_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(width):
            ngram_hashes *= SPLITMIX_GAMMA
            ngram_hashes += padded_hashes[shift : shift + len(ngram_hashes)]
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return splitmix64(ngram_hashes[concat_ranges(offsets[:-1], counts)]), counts
