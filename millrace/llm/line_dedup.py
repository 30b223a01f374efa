"""Line-level deduplication: remove blocks of lines that a document shares with an earlier document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    split,
    struct,
    when,
)

from millrace.llm import frames
from millrace.llm.arrays import to_list_array, counts_to_offsets, hash_spans
from millrace.llm.patience import find_matching_blocks
from millrace.llm.text import Words, slice_batches
from millrace.session import Scratch, truncate_lineage

KEY = "key struct<doc_id: long, digest: long>"
FINGERPRINTS_SCHEMA = (
    f"{KEY}, hashes array<long>, numbers array<long>, lengths array<long>, "
    "block_anchors array<long>, passage_anchors array<long>"
)


def remove_aligned_blocks(
    docs: DataFrame, min_block_bytes: int = 40, passage_bytes: int = 200
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and add a ``lines_removed`` count, preserving all rows and columns.

    Candidate pairs are found by joining on anchors. An anchor is the hash of a line, or of enough consecutive short
    lines to reach ``min_block_bytes``. Passages of ``passage_bytes`` and full texts are also anchors: they are more
    selective, so they find the source of a copy even when its individual lines first appeared elsewhere. There is no
    document frequency cutoff, so boilerplate such as a licence notice is removed too.

    Each document is paired with the earliest document (smallest ``doc_id``) containing each of its anchors, so n
    copies produce n - 1 pairs. Each pair is aligned with patience diff, and every matching block of at least
    ``min_block_bytes`` is removed from the later document; exact duplicates are emptied regardless of size. Lines are
    trimmed before comparison. Blank lines do not split a block and belong to the preceding block. Only whole lines
    are removed, so duplicate text is kept if its line also contains other words.

    Null or blank texts and rows with a null id are returned unchanged, and long texts are not truncated. Rows with the
    same id are never paired, so duplicate rows get the same result. An existing ``lines_removed`` column is
    overwritten. Empty input produces empty output.
    """
    if not 0 < min_block_bytes <= passage_bytes:
        raise ValueError("min_block_bytes must be positive and at most passage_bytes")
    with Scratch(docs.sparkSession) as scratch:
        texts = docs.filter("doc_id IS NOT NULL").select(
            frames.document_key(), frames.text()
        )
        fingerprints = frames.map_batches(
            texts, FINGERPRINTS_SCHEMA, _outline, min_block_bytes, passage_bytes
        )
        fingerprints = scratch.store(
            fingerprints.filter("size(hashes) > 0").dropDuplicates(["key"])
        )
        earlier_docs = fingerprints.selectExpr(
            "key.doc_id AS partner", "hashes AS partner_hashes"
        )
        later_docs = fingerprints.select("key", "hashes", "numbers", "lengths")
        pairs = (
            _find_alignment_candidates(fingerprints, scratch)
            .join(earlier_docs, "partner")
            .join(later_docs, "key")
        )
        duplicate_lines = frames.map_batches(
            pairs, f"{KEY}, line long", _align, min_block_bytes
        )
        removals = truncate_lineage(
            duplicate_lines.groupBy("key").agg(collect_set("line").alias("cut"))
        )

    # Force a sort-merge join: removals grow with the corpus and compress too well for file size to show if a broadcast is safe.
    joined = docs.select(frames.document_key(), struct("*").alias("row")).join(
        removals.hint("merge"), "key", "left"
    )
    joined = joined.withColumn(
        "lines", when(col("cut").isNotNull(), split("row.text", "\n"))
    )
    remaining_lines = expr(
        "transform(array_except(sequence(0L, size(lines) - 1), cut), line -> lines[int(line)])"
    )
    updated_row = col("row").withField(
        "text", coalesce(array_join(remaining_lines, "\n"), "row.text")
    )
    updated_row = updated_row.withField(
        "lines_removed", coalesce(array_size("cut"), lit(0)).cast("long")
    )
    return joined.select(updated_row.alias("row")).select("row.*")


def _find_alignment_candidates(fingerprints: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each document with the earlier documents in which its anchors first occur.

    First occurrences are computed with a partial aggregate and materialized, so AQE can split the join on a skewed anchor.
    """
    all_anchors = (
        "array_distinct(concat(block_anchors, passage_anchors, array(key.digest)))"
    )
    anchors = fingerprints.selectExpr("key", f"explode({all_anchors}) AS anchor")
    doc_id_bounds = anchors.groupBy("anchor").agg(
        F.min("key.doc_id").alias("partner"), F.max("key.doc_id").alias("latest")
    )
    candidates = anchors.join(
        scratch.store(
            doc_id_bounds.filter("partner < latest").select("anchor", "partner")
        ),
        "anchor",
    )
    return candidates.filter("key.doc_id > partner").select("key", "partner").distinct()


def _outline(
    batches: Iterator[pa.RecordBatch], min_block_bytes: int, passage_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        lines = words.lines(trimmed=True)
        hashes = hash_spans(words.data, lines.start, lines.end).view(np.int64)
        lengths = lines.end - lines.start
        line_counts = np.bincount(lines.text, minlength=len(batch))
        columns = {
            "key": batch["key"],
            "hashes": to_list_array(hashes, line_counts),
            "numbers": to_list_array(lines.number, line_counts),
            "lengths": to_list_array(lengths, line_counts),
        }

        # An anchor weights its line hashes by 1, 3, 5, ..., so two prefix sums give every anchor in one vectorized pass.
        byte_offsets = counts_to_offsets(lengths)
        hash_sums = counts_to_offsets(hashes)
        weighted_sums = counts_to_offsets(hashes * (2 * np.arange(len(hashes)) + 1))
        for name, min_bytes in ("block_anchors", min_block_bytes), (
            "passage_anchors",
            passage_bytes,
        ):
            stops = np.searchsorted(byte_offsets, byte_offsets[:-1] + min_bytes)
            start = np.flatnonzero(
                stops <= counts_to_offsets(line_counts)[lines.text + 1]
            )
            stop = stops[start]
            anchors = (
                weighted_sums[stop]
                - weighted_sums[start]
                - 2 * start * (hash_sums[stop] - hash_sums[start])
            )
            columns[name] = to_list_array(
                anchors, np.bincount(lines.text[start], minlength=len(batch))
            )
        yield pa.record_batch(columns)


def _align(
    batches: Iterator[pa.RecordBatch], min_block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, duplicate_lines = [], []
        columns = (
            batch[name] for name in ("hashes", "partner_hashes", "numbers", "lengths")
        )
        for row_index, values in enumerate(zip(*columns)):
            hashes, partner_hashes, line_numbers, lengths = (
                value.values.to_numpy().tolist() for value in values
            )
            line_numbers.append(line_numbers[-1] + 1)
            for start, _, n_lines in find_matching_blocks(hashes, partner_hashes):
                if sum(
                    lengths[start : start + n_lines]
                ) >= min_block_bytes or n_lines == len(hashes) == len(partner_hashes):
                    duplicate_lines += range(
                        line_numbers[start], line_numbers[start + n_lines]
                    )
            row_indices += [row_index] * (len(duplicate_lines) - len(row_indices))
        yield pa.record_batch(
            {
                "key": batch["key"].take(np.array(row_indices, int)),
                "line": np.array(duplicate_lines, np.int64),
            }
        )
