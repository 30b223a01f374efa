"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with a separate codebook, and the two centroids identify the vector's cell. A query
probes cells in order of summed distance until it has enough candidates, which are then reranked by exact distance.
"""

import heapq
from collections.abc import Iterator
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
)

from millrace.llm import frames
from millrace.llm.arrays import (
    to_list_array,
    to_matrix,
    counts_to_offsets,
    concat_ranges,
)
from millrace.session import truncate_lineage

ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 512
KMEANS_ITERATIONS = 12
TRIAL_QUERIES = 300

# Approximate number of entries, and approximate maximum number of queries, per reranking task.
SHARD_ENTRIES = 4096
SHARD_QUERIES = 2048

PROBES_SCHEMA = "query_id long, query array<double>, shard long, cells array<long>"


class Codebooks(NamedTuple):
    """Centroids for each vector half. Cell ``i * len(second) + j`` pairs ``first[i]`` with ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.hsplit(vectors, [self.first.shape[1]])
        return _squared_distances(first_half, self.first), _squared_distances(
            second_half, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_distances, second_distances = self.distances(vectors)
        return first_distances.argmin(axis=1) * len(
            self.second
        ) + second_distances.argmin(axis=1)


def nearest_cells(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[int]:
    """Yield all cells in order of a query's summed distance to their two centroids. The heap holds only the frontier."""
    rows = np.argsort(first_distances, kind="stable").tolist()
    columns = np.argsort(second_distances, kind="stable").tolist()
    row_distances = first_distances[rows].tolist()
    column_distances = second_distances[columns].tolist()
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )


class MultiIndex:
    """An index of the valid rows of ``vectors`` (``vec_id``, ``embedding``), persisted to shared storage.

    The codebooks are fitted on about ``sample_size`` rows. Only that sample and the cell sizes (at most
    ``MAX_CENTROIDS ** 2`` values) are collected to the driver.

    A row is excluded from indexing and querying if its id or vector is null, or if the vector is all zeros, contains a
    null or non-finite component, or does not have the most common length. Duplicate rows are indexed separately. Other
    columns are ignored, and an empty index returns no results.
    """

    def __init__(self, vectors: DataFrame, sample_size: int = 20_000):
        valid_vectors = _filter_valid_vectors(vectors)
        length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
        dimensions, self.size = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (0, 0)
        valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)

        sample = (
            valid_vectors.filter(
                frames.hash_sample(col("vector"), sample_size, self.size)
            )
            .select("vector")
            .distinct()
        )
        self._sample = np.unique(
            to_matrix(sample.toArrow()["vector"], dimensions), axis=0
        )
        n_centroids = min(isqrt(self.size // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
        self.codebooks = Codebooks(
            *(
                _kmeans(half, n_centroids)
                for half in np.hsplit(self._sample, [dimensions // 2])
            )
        )

        schema = "vec_id long, vector array<double>, cell long"
        self.entries = truncate_lineage(
            frames.map_batches(valid_vectors, schema, _assign, self.codebooks)
        )
        cell_counts = self.entries.groupBy("cell").count().toArrow()
        self._cell_sizes = np.zeros(self.codebooks.n_cells, np.int64)
        self._cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts[
            "count"
        ].to_numpy()

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        min_candidates: int = 500,
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours per query: ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

        The score is the double-precision Euclidean distance, with ties broken by the smaller id. Entries with the same
        id as the query are excluded. Queries are deduplicated by id, keeping the lexicographically smallest vector.

        Each query reranks the fraction of the index needed to reach ``recall``, measured against brute force on the
        sample, and at least ``min_candidates`` entries. A ``recall`` of 1 ranks all entries, giving an exact search.
        """
        spark = queries.sparkSession
        n_candidates = max(
            ceil(self.share_for(recall, k) * self.size), min_candidates, k + 1
        )
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("vector") == self.codebooks.dimensions
        )
        valid_queries = valid_queries.groupBy("vec_id").agg(
            F.min("vector").alias("vector")
        )
        probes = truncate_lineage(
            frames.map_batches(
                valid_queries,
                PROBES_SCHEMA,
                _probe,
                self.codebooks,
                self._cell_sizes,
                n_candidates,
            )
        )
        salt_counts = truncate_lineage(
            probes.groupBy("shard").agg(
                F.ceil(count("*") / SHARD_QUERIES).alias("lots")
            )
        )

        # Concatenate cells and split them into equal-sized shards, so a hot cell spans several shards and avoids skew.
        cell_sizes = self._cell_sizes
        layout = pa.table(
            {
                "cell": np.arange(len(cell_sizes)),
                "before": counts_to_offsets(cell_sizes)[:-1],
                "size": cell_sizes,
            }
        )
        entries = self.entries.join(
            broadcast(spark.createDataFrame(layout)), "cell"
        ).selectExpr(
            "vec_id",
            "vector",
            "cell",
            f"(before + pmod(xxhash64(vec_id), size)) div {SHARD_ENTRIES} AS shard",
        )
        entries = entries.join(salt_counts, "shard").selectExpr(
            "vec_id", "vector", "cell", "shard", "explode(sequence(0, lots - 1)) AS lot"
        )
        probes = (
            probes.join(salt_counts, "shard")
            .withColumn("lot", expr("pmod(xxhash64(query_id), lots)"))
            .drop("lots")
        )

        dimensions = self.codebooks.dimensions
        cogrouped = entries.groupBy("shard", "lot").cogroup(
            probes.groupBy("shard", "lot")
        )
        neighbours = cogrouped.applyInArrow(
            lambda shard_entries, shard_probes: _rerank(
                shard_entries, shard_probes, dimensions, k
            ),
            "query_id long, vec_id long, score double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return neighbours.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def share_for(self, recall: float, k: int) -> float:
        """Estimate the fraction of the sample that a query must scan to reach the target ``recall`` at ``k``."""
        if recall >= 1 or len(self._sample) <= k + 1:
            return 1.0
        cells = self.codebooks.cells(self._sample)
        trial_queries = self._sample[:: ceil(len(self._sample) / TRIAL_QUERIES)]
        sample_distances = _squared_distances(trial_queries, self._sample)
        scan_fractions = []
        for exact_distances, first_distances, second_distances in zip(
            sample_distances, *self.codebooks.distances(trial_queries)
        ):
            neighbours = np.argpartition(exact_distances, [0, k])[1 : k + 1]
            cell_distances = np.add.outer(first_distances, second_distances).ravel()[
                cells
            ]
            scan_fractions.append(
                (cell_distances <= cell_distances[neighbours, None]).mean(axis=1)
            )
        return float(np.quantile(scan_fractions, recall))


def measure_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours present in ``retrieved``, or 1 if ``ground_truth`` is empty."""
    join_keys = ["query_id", "vec_id"]
    matched = ground_truth.select(join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")).distinct(), join_keys, "left"
    )
    return matched.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('Infinity'))"
    return typed_vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += np.square(points).sum(axis=1)[:, None]
    distances += np.square(centroids).sum(axis=1)
    return distances


def _kmeans(points: np.ndarray, size: int) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(0).permutation(points)[:size]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _assign(
    batches: Iterator[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "cell",
            pa.array(codebooks.cells(to_matrix(batch["vector"], codebooks.dimensions))),
        )


def _probe(
    batches: Iterator[pa.RecordBatch],
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    candidates: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard, listing the cells to probe in that shard."""
    offsets = counts_to_offsets(cell_sizes)
    sizes = cell_sizes.tolist()
    first_shard = offsets[:-1] // SHARD_ENTRIES
    n_shards = (offsets[1:] - 1) // SHARD_ENTRIES - first_shard + 1
    for batch in batches:
        for row_index, distances in enumerate(
            zip(*codebooks.distances(to_matrix(batch["vector"], codebooks.dimensions)))
        ):
            probe_cells, n_entries = [], 0
            for cell in filter(sizes.__getitem__, nearest_cells(*distances)):
                probe_cells.append(cell)
                if (n_entries := n_entries + sizes[cell]) >= candidates:
                    break
            cells = np.sort(probe_cells)
            shards, counts = np.unique(
                concat_ranges(first_shard[cells], n_shards[cells]), return_counts=True
            )
            query_id, query = batch.take(np.full(len(shards), row_index)).columns
            cells_by_shard = to_list_array(np.repeat(cells, n_shards[cells]), counts)
            yield pa.record_batch(
                {
                    "query_id": query_id,
                    "query": query,
                    "shard": shards,
                    "cells": cells_by_shard,
                }
            )


def _rerank(entries: pa.Table, probes: pa.Table, dimensions: int, k: int) -> pa.Table:
    entries = entries.sort_by("vec_id")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = to_matrix(entries["vector"], dimensions)
    queries = to_matrix(probes["query"], dimensions)
    query_ids, neighbour_ids, scores = [], [], []
    for query_id, query, probe_cells in zip(
        probes["query_id"].to_pylist(), queries, probes["cells"]
    ):
        candidate_indices = np.flatnonzero(
            np.isin(cells, probe_cells.values.to_numpy()) & (ids != query_id)
        )
        distances = np.sqrt(np.square(vectors[candidate_indices] - query).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[:k]
        query_ids += [query_id] * len(top_k)
        neighbour_ids += ids[candidate_indices[top_k]].tolist()
        scores += distances[top_k].tolist()
    return pa.table(
        {
            "query_id": np.int64(query_ids),
            "vec_id": np.int64(neighbour_ids),
            "score": np.float64(scores),
        }
    )
