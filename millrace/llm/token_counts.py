"""Count tokens per field or section, tokenizing each full document once.

Tokenizing sections separately gives counts that do not add up to the model's input, because tokens can cross section
boundaries. Instead, the character spans of the full document's tokens are interval-joined to the section spans.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct

from millrace.llm import frames
from millrace.llm.arrays import counts_to_offsets, concat_ranges, run_start_mask
from millrace.llm.text import slice_batches
from millrace.llm.tokenizer import (
    ENCODING_BYTES,
    Encoder,
    TokenSpans,
    broadcast_tokenizer,
)

ALLOCATION_RULES = ("largest", "first", "last")

SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
TOKEN_COUNTS_SCHEMA = (
    "doc_id long, section_no long, section string, start long, end long, n_tokens long, n_crossing long, "
    "doc_tokens long"
)


class Sections(NamedTuple):
    """Parallel arrays of each section's document row index, name, and character span within that document."""

    row: np.ndarray
    name: pa.Array
    start: np.ndarray
    end: np.ndarray


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "largest",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per section of each document (``doc_id``, ``text``), with the ``n_tokens`` allocated to it.

    ``sections`` is an array of (name, start, exclusive end) structs with zero-based code point offsets. A token that
    overlaps one section is allocated to it. If it overlaps several, ``rule`` selects the ``first``, the ``last``, or
    the one with the ``largest`` overlap (ties go to the first). ``n_crossing`` counts the tokens that cross a section's
    boundaries, regardless of allocation. Tokens outside all sections are counted in a row with a null ``section_no``,
    so a document's ``n_tokens`` always sum to its ``doc_tokens``.

    Sections are numbered by start offset and clipped to the text; overlapping characters go to the earlier section.
    Sections with a null bound are dropped. Null and empty texts have 0 tokens, and a document without sections still
    produces one row. Long texts are not truncated. Duplicate rows and null IDs each produce their own output rows,
    other columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    texts_df = docs.select(
        frames.doc_id(), frames.text(), sections.cast(SECTIONS_SCHEMA).alias("sections")
    )
    return _count_tokens(texts_df, _get_provided_sections, rule, tokenizer_path)


def count_paragraph_tokens(
    docs: DataFrame, rule: str = "largest", tokenizer_path: str | None = None
) -> DataFrame:
    """Count tokens per newline-delimited paragraph. See :func:`count_section_tokens`."""
    return _count_tokens(
        docs.select(frames.doc_id(), frames.text()),
        _split_paragraphs,
        rule,
        tokenizer_path,
    )


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count tokens per field, where the model input is ``fields`` concatenated with ``separator``.

    Null fields are treated as empty strings. See :func:`count_section_tokens`.
    """
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    spans, start = [], lit(0)
    for field, value in zip(fields, values):
        spans.append(struct(lit(field), start, start + length(value)))
        start = start + length(value) + len(separator)
    docs = records.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(spans).alias("spans"),
    )
    return count_section_tokens(docs, col("spans"), rule, tokenizer_path)


def _count_tokens(
    texts_df: DataFrame,
    find: Callable[[pa.RecordBatch], Sections],
    rule: str,
    path: str | None,
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    return frames.map_batches(
        texts_df,
        TOKEN_COUNTS_SCHEMA,
        _attribute,
        broadcast_tokenizer(texts_df.sparkSession, path),
        find,
        rule,
    )


def _get_provided_sections(batch: pa.RecordBatch) -> Sections:
    name, start, end = batch["sections"].flatten().flatten()
    has_bounds = pc.and_(start.is_valid(), end.is_valid())
    row, start, end = (
        v.filter(has_bounds).to_numpy()
        for v in (pc.list_parent_indices(batch["sections"]), start, end)
    )
    order = np.lexsort([end, start, row])
    return Sections(
        row[order], name.filter(has_bounds).take(order), start[order], end[order]
    )


def _split_paragraphs(batch: pa.RecordBatch) -> Sections:
    lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
    row = pc.list_parent_indices(lines).to_numpy()
    lengths = pc.utf8_length(lines.flatten()).to_numpy()
    line_offsets = counts_to_offsets(lengths + 1)
    start = line_offsets[:-1] - line_offsets[lines.offsets.to_numpy()[row]]
    non_empty = lengths > 0
    return Sections(
        row[non_empty],
        pa.repeat("paragraph", non_empty.sum()),
        start[non_empty],
        (start + lengths)[non_empty],
    )


def _attribute(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    find: Callable[[pa.RecordBatch], Sections],
    rule: str,
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer.value)
    for batch in slice_batches(batches, ENCODING_BYTES):
        tokens = encoder.spans(batch["text"])
        row, name, start, end = find(batch)
        lengths = pc.utf8_length(batch["text"]).fill_null(0).to_numpy()
        doc_offsets = counts_to_offsets(lengths)[row]
        end = np.maximum.accumulate(
            np.maximum(start, end).clip(0, lengths[row]) + doc_offsets
        )
        start = np.maximum(
            start.clip(0, lengths[row]) + doc_offsets, np.concatenate([[0], end])[:-1]
        )
        n_allocated, n_crossing = _allocate_tokens(tokens, start, end, rule)
        section_batch = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "section_no": concat_ranges(0, np.bincount(row)),
                "section": name,
                "start": start - doc_offsets,
                "end": end - doc_offsets,
                "n_tokens": n_allocated,
                "n_crossing": n_crossing,
                "doc_tokens": tokens.counts[row],
            }
        )
        yield section_batch

        n_unallocated = tokens.counts - np.bincount(
            row, n_allocated, len(batch)
        ).astype(np.int64)
        unallocated_cols = {
            field.name: pa.nulls(len(batch), field.type)
            for field in section_batch.schema
        }
        unallocated_cols.update(
            doc_id=batch["doc_id"],
            n_tokens=n_unallocated,
            n_crossing=0 * n_unallocated,
            doc_tokens=tokens.counts,
        )
        yield pa.record_batch(unallocated_cols).filter(
            (n_unallocated > 0) | (np.bincount(row, minlength=len(batch)) == 0)
        )


def _allocate_tokens(
    tokens: TokenSpans, start: np.ndarray, end: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Count the allocated and boundary-crossing tokens per section. Token and section spans must both be sorted."""
    start = start.astype(tokens.starts.dtype)
    end = end.astype(tokens.ends.dtype)
    overlap_start = np.searchsorted(tokens.ends, start, "right")
    overlap_end = np.where(
        start < end, np.searchsorted(tokens.starts, end), overlap_start
    )
    contained_start = np.searchsorted(tokens.starts, start).clip(
        overlap_start, overlap_end
    )
    contained_end = np.searchsorted(tokens.ends, end, "right").clip(
        contained_start, overlap_end
    )

    crossing_counts = np.concatenate(
        [contained_start - overlap_start, overlap_end - contained_end]
    )
    token_idx = concat_ranges(
        np.concatenate([overlap_start, contained_end]), crossing_counts
    )
    section_idx = np.repeat(np.tile(np.arange(len(start)), 2), crossing_counts)
    overlap = np.minimum(tokens.ends[token_idx], end[section_idx]) - np.maximum(
        tokens.starts[token_idx], start[section_idx]
    )
    order = np.lexsort(
        [
            section_idx,
            {"largest": -overlap, "first": section_idx, "last": -section_idx}[rule],
            token_idx,
        ]
    )
    assigned_sections = section_idx[order][run_start_mask(token_idx[order])]
    assigned_counts = np.bincount(assigned_sections, minlength=len(start))
    return contained_end - contained_start + assigned_counts, np.bincount(
        section_idx, minlength=len(start)
    )
