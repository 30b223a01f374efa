"""An exact Jaccard self-join on word shingles, through R-trees of count vectors.

Shingles are hashed into groups, and a set becomes the point that counts its shingles per group. Two sets cannot
share more than the sum of their coordinates' minima, and the upper corners of two boxes bound that sum for all
points in them. So an R-tree of the points discards whole subtrees, and only the surviving pairs are intersected.

One tree cannot hold a corpus. Sets that link share a shingle among the rarest few of each, so every such shingle opens
a *cell*, and each cell gets trees of its own. Equal texts enter as one set, and a large cell is cut into tiles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    shiftright,
    unhex,
    when,
    xxhash64,
)

from millrace.llm import count_vectors, frames, rtree
from millrace.llm.arrays import to_list_array, counts_to_offsets, concat_ranges
from millrace.llm.shingles import HASH_BITS, Shingler, fit_shingler
from millrace.llm.text import slice_batches
from millrace.operators.components import connected_components
from millrace.session import Scratch, truncate_lineage

CROWDED_CELL = 16
BLOCK_POINTS = 1024

SKETCHES_SCHEMA = (
    "key struct<doc_id: long, digest: long>, text_id binary, size long, prefix array<long>, counts binary, "
    "fine_counts binary"
)
SHINGLE_SETS_SCHEMA = "set_id long, shingles array<long>"
PAIRS_SCHEMA = "a long, b long"


class JaccardJoinResult(NamedTuple):
    """``links`` between different texts, each named by its smallest id, and the ``members`` that have each text."""

    links: DataFrame
    members: DataFrame


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> JaccardJoinResult:
    """Every link between the texts of ``docs`` (``doc_id``, ``text``).

    ``links`` has ``doc_a``, ``doc_b`` and their ``similarity``; ``members`` has ``doc_id``, ``n_shingles`` and
    ``representative``, which is null for a text without words. A group of n near copies has up to n² / 2 links, so
    prefer :func:`jaccard_components`, which also says how odd rows are treated, if the groups are all you need.
    """
    with Scratch(docs.sparkSession) as scratch:
        search = _SimilarityIndex(docs, width, threshold, scratch)
        apart = search.entries.withColumns(
            {"component": col("set_id"), "settled": lit(False)}
        )
        links = search.verified(search.candidates(apart))
        names = scratch.store(
            search.texts().selectExpr(
                "text_id", "set_id", "first.key.doc_id AS representative"
            )
        )
        for end in "ab":
            links = links.join(
                names.selectExpr(f"set_id AS {end}", f"representative AS id_{end}"), end
            )
        links = links.selectExpr("array_sort(array(id_a, id_b)) AS ids", "similarity")
        members = search.sketches.join(names, "text_id", "left")
        return JaccardJoinResult(
            truncate_lineage(
                links.selectExpr("ids[0] AS doc_a", "ids[1] AS doc_b", "similarity")
            ),
            truncate_lineage(
                members.selectExpr("key.doc_id", "size AS n_shingles", "representative")
            ),
        )


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles``, and the smallest id that links lead to, ``component_id``.

    Two documents link if the Jaccard similarity of their sets of ``width``-word shingles is at least ``threshold``,
    compared in whole numbers, so a tie links. Whole texts are compared, however long. Null and blank texts have no
    shingles and link with nothing. Rows are linked by their texts alone: each row that repeats an id or has none gets
    its own result, and a component without any id has a null one. Other columns are ignored; no rows give no rows.
    """
    grouped = _assign_components(docs, width, threshold)
    return grouped.selectExpr(
        "key.doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One whole row of ``docs`` for each of :func:`jaccard_components`: the one with the smallest id."""
    leaders = (
        _assign_components(docs, width, threshold)
        .selectExpr("leader AS key", "1 AS times")
        .distinct()
    )
    return frames.replicate_rows_by_key(docs, frames.document_key(), leaders)


def _assign_components(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Each row's ``key`` and ``size``, and the key of its component's ``leader``.

    Sets in a crowded cell are first compared with its most central one, the hub. That joins a group of n near copies
    by about n comparisons. The trees then pass over pairs that are joined already, and search all others.
    """
    with Scratch(docs.sparkSession) as scratch:
        search = _SimilarityIndex(docs, width, threshold, scratch)
        crowded = col("members") > CROWDED_CELL
        spokes = (
            search.entries.filter(crowded)
            .selectExpr("set_id AS a", "hub AS b")
            .filter("a != b")
            .distinct()
        )
        joined = connected_components(search.verified(spokes).select("a", "b"))

        entries = _with_component(
            _with_component(search.entries, "set_id", "component", joined),
            "hub",
            "core",
            joined,
        )
        entries = scratch.store(
            entries.withColumn("settled", crowded & (col("component") == col("core")))
        )
        links = search.verified(search.candidates(entries)).select("a", "b")
        components = connected_components(links.union(joined))

        texts = scratch.store(
            _with_component(search.texts(), "set_id", "component", components)
        )
        leaders = scratch.store(
            texts.groupBy("component").agg(F.min("first")["key"].alias("leader"))
        )
        led = search.sketches.join(texts.join(leaders, "component"), "text_id", "left")
        return truncate_lineage(
            led.selectExpr("key", "size", "coalesce(leader, key) AS leader")
        )


def _with_component(
    frame: DataFrame, node: str, name: str, components: DataFrame
) -> DataFrame:
    return frame.join(components.toDF(node, name), node, "left").withColumn(
        name, coalesce(name, node)
    )


class _SimilarityIndex:
    """The stored index of one corpus: a sketch per row, with its point, and the entries of all cells."""

    def __init__(self, docs: DataFrame, width: int, threshold: float, scratch: Scratch):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.scratch = scratch
        self.docs = docs.select(frames.document_key(), frames.text())
        self.shingler = fit_shingler(self.docs, width)

        named = self.docs.withColumn("text_id", unhex(md5("text")))
        sketches = frames.map_batches(
            named, SKETCHES_SCHEMA, _sketch, self.shingler, self.threshold
        )
        self.sketches = scratch.store(
            sketches.withColumn("set_id", monotonically_increasing_id())
        )
        self.entries = scratch.store(self._cell_entries())

    def texts(self) -> DataFrame:
        """A row per distinct text that has words, with the ``first`` of its rows: by id, and those without last."""
        first = expr("min(struct(isnull(key.doc_id) AS nameless, key)) AS first")
        return (
            self.sketches.filter("size > 0")
            .groupBy("text_id")
            .agg(F.min("set_id").alias("set_id"), first)
        )

    def candidates(self, entries: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` of different ``component`` that the trees cannot rule out.

        A cell's entries are dealt into blocks, and a tile holds one block or two. Entries that are ``settled`` share a
        component, so their blocks meet only the others', and a cell that is wholly settled has no tiles.
        """
        loose = (
            entries.filter("NOT settled")
            .groupBy("shingle")
            .agg(count("*").alias("loose"))
        )
        blocks = self.scratch.store(
            loose.selectExpr(
                "shingle", "loose", f"ceil(loose / {BLOCK_POINTS}) AS open"
            )
        )
        dealt = entries.join(blocks, "shingle").join(
            self.sketches.select("set_id", "counts"), "set_id"
        )
        dealt = dealt.withColumn(
            "closed", ceil((col("members") - col("loose")) / BLOCK_POINTS)
        ).selectExpr(
            "*",
            "if(settled, open + pmod(hash(set_id), closed), pmod(hash(set_id), open)) AS block",
            "explode(sequence(0, if(settled, open, open + closed) - 1)) AS other",
        )
        tiles = dealt.selectExpr(
            "xxhash64(shingle, least(block, other), greatest(block, other)) AS tile",
            "if(block = other, set_id, block) AS side",
            *("block", "set_id", "component", "size", "rest", "counts"),
        )
        packed = tiles.repartition("tile").sortWithinPartitions(
            "tile", "block", "size", "rest"
        )
        return frames.map_batches(
            packed, PAIRS_SCHEMA, _search_trees, self.threshold
        ).distinct()

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs ``(a, b)`` that link, with their ``similarity``. Only their sets are ever stored whole."""
        pairs = self.scratch.store(self._bounded(pairs))
        ends = pairs.selectExpr("explode(array(a, b)) AS set_id")
        wanted = self.scratch.store(
            self.sketches.select("key", "set_id").join(ends, "set_id", "left_semi")
        )
        texts = frames.prefiltered_join(self.docs, wanted).dropDuplicates(["key"])
        sets = self.scratch.store(
            frames.map_batches(texts, SHINGLE_SETS_SCHEMA, _expand, self.shingler)
        )
        for end in "ab":
            pairs = pairs.join(
                sets.selectExpr(f"set_id AS {end}", f"shingles AS set_{end}"), end
            )
        overlap = F.size(array_intersect("set_a", "set_b")).cast("long")
        both_sizes = F.size("set_a").cast("long") + F.size("set_b")
        linked = pairs.filter(_meets_threshold(self.threshold, overlap, both_sizes))
        return linked.select(
            "a", "b", (overlap / (both_sizes - overlap)).alias("similarity")
        )

    def _bounded(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs ``(a, b)`` that their finest count vectors cannot rule out."""
        for end in "ab":
            points = self.sketches.selectExpr(
                f"set_id AS {end}", f"fine_counts AS fine_{end}", f"size AS size_{end}"
            )
            pairs = pairs.join(points, end)
        return frames.map_batches(pairs, PAIRS_SCHEMA, _bound_pairs, self.threshold)

    def _cell_entries(self) -> DataFrame:
        """A row per set and cell. ``rest`` counts the set's shingles from the cell's own onwards.

        A pair is needed only in the cell of its first common shingle, where ``rest`` bounds its overlap. So of cells
        with the same members only the first is kept, and none in which no set has enough left to link.
        """
        sets = self.sketches.groupBy("text_id").agg(
            F.min("set_id").alias("set_id"),
            F.first("size").alias("size"),
            F.first("prefix").alias("prefix"),
        )
        postings = sets.selectExpr(
            "set_id", "size", "posexplode(prefix) AS (position, shingle)"
        )
        # Most postings go here, for want of another set of like size. Common shingles are spread out and all stay.
        common = shiftright("shingle", HASH_BITS) > 0
        size = col("size")
        by_size = Window.partitionBy("shingle", when(common, col("set_id"))).orderBy(
            "size"
        )
        smaller = lag(size).over(by_size)
        larger = lead(size).over(by_size)
        matched = _meets_threshold(
            self.threshold, smaller, smaller + size
        ) | _meets_threshold(self.threshold, size, size + larger)
        shared = postings.withColumn("shared", common | matched).filter("shared")
        shared = self.scratch.store(
            shared.selectExpr("shingle", "set_id", "size", "size - position AS rest")
        )

        cells = shared.groupBy("shingle").agg(
            count("*").alias("members"),
            bit_xor(xxhash64("set_id")).alias("roster"),
            expr("max(struct(rest / size, set_id)).set_id AS hub"),
            bool_or(
                _meets_threshold(self.threshold, col("rest"), 2 * col("size"))
            ).alias("hopeful"),
        )
        cells = cells.filter("members > 1 AND hopeful").groupBy("members", "roster")
        firsts = cells.agg(
            F.min("shingle").alias("shingle"), min_by("hub", "shingle").alias("hub")
        )
        return shared.join(firsts.drop("roster"), "shingle")


def _meets_threshold(threshold: Fraction, overlap: Any, both_sizes: Any) -> Any:
    """Whether two sets with that overlap link; for columns and arrays alike."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= both_sizes * threshold.numerator
    )


def _sketch(
    batches: Iterator[pa.RecordBatch], shingler: Shingler, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, sizes = shingler.sets(batch["text"])
        spare = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        lengths = np.minimum(spare + 1, sizes)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "text_id": batch["text_id"],
                "size": sizes,
                "prefix": to_list_array(
                    shingles[concat_ranges(counts_to_offsets(sizes)[:-1], lengths)],
                    lengths,
                ),
                "counts": count_vectors.build_coarse_vectors(shingles, sizes),
                "fine_counts": count_vectors.build_fine_vectors(shingles, sizes),
            }
        )


def _expand(
    batches: Iterator[pa.RecordBatch], shingler: Shingler
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {
                "set_id": batch["set_id"],
                "shingles": to_list_array(*shingler.sets(batch["text"])),
            }
        )


def _bound_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size_a = batch["size_a"].to_numpy()
        size_b = batch["size_b"].to_numpy()
        bounds = map(
            count_vectors.most_shared,
            batch["fine_a"].tolist(),
            size_a,
            batch["fine_b"].tolist(),
            size_b,
        )
        yield batch.select(["a", "b"]).filter(
            _meets_threshold(threshold, np.fromiter(bounds, np.int64), size_a + size_b)
        )


def _search_trees(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """The tile is one more coordinate, so that a single tree serves all the small tiles of a batch."""
    for batch in _rebatch_by_tile(batches):
        points = {
            name: batch[name].to_numpy()
            for name in ("tile", "side", "component", "size", "rest")
        }
        points["counts"] = count_vectors.to_points(batch["counts"], batch["size"])
        ids = batch["set_id"].to_numpy()
        for a, b in rtree.self_join(points, partial(_may_meet_threshold, threshold)):
            yield pa.record_batch(
                {"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b])}
            )


def _may_meet_threshold(
    threshold: Fraction, boxes: rtree.Boxes, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    low, high, _ = boxes
    both_sizes = low["size"][a] + low["size"][b]
    hopeful = high["tile"][a] >= low["tile"][b]
    for name in "side", "component":
        hopeful &= (low[name][a] < high[name][b]) | (low[name][b] < high[name][a])
    hopeful &= _meets_threshold(
        threshold, np.minimum(high["rest"][a], high["rest"][b]), both_sizes
    )
    most_shared = np.minimum(
        high["counts"][a[hopeful]], high["counts"][b[hopeful]]
    ).sum(axis=1, dtype=np.int64)
    hopeful[np.flatnonzero(hopeful)] = _meets_threshold(
        threshold, most_shared, both_sizes[hopeful]
    )
    return hopeful


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move the ends of batches, which are sorted by tile, so that no tile is split."""
    held = []
    for batch in batches:
        merged = pa.concat_batches([*held, batch])
        tiles = merged["tile"].to_numpy()
        last_tile = np.searchsorted(tiles, tiles[-1])
        yield merged.slice(0, last_tile)
        held = [merged.slice(last_tile)]
    yield from held
