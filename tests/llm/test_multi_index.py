import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import multi_index
from millrace.llm.multi_index import MultiIndex, measure_recall, nearest_cells
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns


def create_vectors_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    embeddings = [row[1] for row in rows]
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(embeddings, pa.list_(pa.float32()))}
    )
    return spark.createDataFrame(with_conflicting_columns(table))


def brute_force_knn(vectors, query_ids, k=10):
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        nearest_ids = [
            int(vec_id)
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        )


def test_nearest_cells_yields_all_cells_ordered_by_summed_distance():
    first_distances = np.random.default_rng(0).random(7)
    second_distances = np.random.default_rng(1).random(5)
    assert (
        list(nearest_cells(first_distances, second_distances))
        == np.argsort(np.add.outer(first_distances, second_distances), None).tolist()
    )


@pytest.mark.parametrize(
    ("spread", "most_visited"),
    [(3.0, 0.1), (0.0, 0.7)],
    ids=["clustered", "structureless"],
)
def test_recall_against_brute_force(spark, monkeypatch, spread, most_visited):
    monkeypatch.setattr(multi_index, "SHARD_ENTRIES", 500)
    monkeypatch.setattr(multi_index, "SHARD_QUERIES", 20)
    rng = np.random.default_rng(3)
    vectors = np.float32(
        spread * rng.normal(size=(40, 32))[np.arange(6000) % 37]
        + rng.normal(size=(6000, 32))
    )
    vectors[4000:] = vectors[4000]
    vectors_df = create_vectors_df(spark, list(enumerate(vectors)))
    index = MultiIndex(vectors_df, sample_size=4500)
    queries_df = vectors_df.filter("vec_id % 100 = 0")

    exact_df = index.search(queries_df, recall=1)
    approximate_df = index.search(queries_df, min_candidates=0)
    expected = list(brute_force_knn(vectors, range(0, 6000, 100)))
    assert_rows(exact_df, expected)
    hits = {(row[0], row[2]) for row in collect_rows(approximate_df)} & {
        (row[0], row[2]) for row in expected
    }
    assert measure_recall(approximate_df, exact_df) == pytest.approx(
        len(hits) / len(expected)
    )
    assert len(hits) >= 0.9 * len(expected) and index.share_for(0.97, 10) < most_visited


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0, 0]),
        (5, [1, 2, 0]),
        (3, [1, 0, 2]),
        (7, [1, 1, 0]),
        (7, [1, 1, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0, -0.0],
        [1, None, 0],
        [1, np.nan, 0],
        [-np.inf, 0, 0],
        [1, 0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 100), (None, [1, 0, 0])]
    )
    result = MultiIndex(vectors_df).search(vectors_df.filter("vec_id NOT IN (3, 5)"))
    first_query_matches = [
        (0, 1, 7, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 3, 2.0),
        (0, 4, 5, 2.0),
    ]
    assert_rows(
        result,
        [*first_query_matches, (7, 1, 0, 1.0), (7, 2, 5, 1.0), (7, 3, 3, 5**0.5)],
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, None)], [(0, [1.0])]],
    ids=["no rows", "nothing usable", "only the query"],
)
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    assert MultiIndex(vectors_df).search(vectors_df).collect() == []
