import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import count_vectors, jaccard, rtree
from tests.compare import assert_rows
from tests.llm.corpus import (
    document,
    documents,
    make_documents,
    edge_case_documents,
    random_text,
    words_of,
)


def get_shingles(text, width):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(rows, width, threshold):
    shingle_sets = [get_shingles(row["text"], width) for row in rows]
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            str(threshold)
        ):
            yield a, b, overlap / (len(left) + len(right) - overlap)


def expected_components(rows, width, threshold):
    components = [{index} for index in range(len(rows))]
    for a, b, _ in find_similar_pairs(rows, width, threshold):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components = [
                merged if index in merged else component
                for index, component in enumerate(components)
            ]
    for row, component in zip(rows, components):
        doc_ids = {rows[index]["doc_id"] for index in component} - {None}
        yield row["doc_id"], len(get_shingles(row["text"], width)), min(
            doc_ids, default=None
        )


def make_overlapping_texts():
    """Generate near-duplicates above and below any threshold, edit chains, shared passages and low-vocabulary texts."""
    rng, texts = random.Random(2), []

    def apply_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(2)] = random_text(
                rng.random(), rng.randrange(2)
            ).split()
        return words

    for n_words, n_docs in [(12, 10), (60, 120), (100, 40), (400, 6)]:
        texts += [
            " ".join(
                apply_edits(random_text(n_words, n_words).split(), rng.randrange(5))
            )
            for _ in range(n_docs)
        ]
    texts += map(
        " ".join,
        itertools.accumulate(
            [1] * 40, apply_edits, initial=random_text("chain", 70).split()
        ),
    )
    texts += [
        f"{random_text(f'own {n}', n)} {random_text('passage', 60)}" for n in range(40)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randrange(1, 30))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def test_rtree_self_join_finds_all_close_pairs_and_prunes_most_others():
    positions = np.sort(np.random.default_rng(0).integers(0, 100_000, 1001))
    comparison_counts = []

    def is_near(boxes, a, b):
        comparison_counts.append(len(a))
        return boxes.low["place"][b] - boxes.high["place"][a] <= 50

    pairs = [
        pair
        for a, b in rtree.self_join({"place": positions}, is_near)
        for pair in zip(a, b)
    ]
    assert sorted(pairs) == list(
        zip(*np.nonzero(np.triu(positions[None] - positions[:, None] <= 50, 1)))
    )
    assert sum(comparison_counts) < len(positions) ** 2 / 50


@pytest.mark.parametrize("size", [1, 1000, 40_000])
@pytest.mark.parametrize("share", [0, 0.9, 1])
def test_count_vectors_upper_bound_overlap_and_fine_vectors_distinguish_large_sets(
    size, share
):
    hashes = np.random.default_rng(1).integers(0, 2**58, 3 * size)
    overlap = int(size * share)
    sizes = np.array([size, size + size // 10])
    flattened_sets = np.concatenate(
        [hashes[:size], hashes[size - overlap :][: sizes[1]]]
    )
    points = count_vectors.to_points(
        count_vectors.build_coarse_vectors(flattened_sets, sizes), pa.array(sizes)
    )
    left, right = count_vectors.build_fine_vectors(flattened_sets, sizes).tolist()
    assert overlap <= points.min(axis=0).sum()
    assert (
        overlap
        <= count_vectors.most_shared(left, sizes[0], right, sizes[1])
        <= size * (0.87 + share)
    )


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (2, 0.6)])
def test_components_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard, "BLOCK_POINTS", 8)
    monkeypatch.setattr(jaccard, "CROWDED_CELL", 4)
    words = random_text("tie", 23).split()
    boundary_texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        "É",
        "é",
    ]
    rows = (
        make_documents([*make_overlapping_texts(), *boundary_texts])
        + edge_case_documents()
        + [document(None, boundary_texts[0]), document(9100, "ONE")]
    )
    expected = expected_components(rows, width, threshold)
    assert_rows(
        jaccard.jaccard_components(documents(spark, rows), width, threshold), expected
    )


def test_jaccard_join_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_POINTS", 16)
    texts = [*make_overlapping_texts(), ""]
    edges_df, members_df = jaccard.jaccard_join(documents(spark, make_documents(texts)))
    canonical_ids = list(map(texts.index, texts))
    assert_rows(
        edges_df,
        [
            edge
            for edge in find_similar_pairs(make_documents(texts), 5, 0.8)
            if {*edge[:2]} <= {*canonical_ids}
        ],
    )
    assert_rows(
        members_df,
        [
            (n, len(get_shingles(text, 5)), canonical_ids[n] if text else None)
            for n, text in enumerate(texts)
        ],
    )


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    original_verify = jaccard._SimilarityIndex.verified
    comparison_counts = []

    def count_and_verify(index, pairs_df):
        comparison_counts.append(pairs_df.count())
        return original_verify(index, pairs_df)

    monkeypatch.setattr(jaccard._SimilarityIndex, "verified", count_and_verify)
    words = random_text("original", 150).split()
    texts = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(1500)
    ]
    assert [
        row.doc_id
        for row in jaccard.drop_near_duplicates(
            documents(spark, make_documents(texts * 2))
        ).collect()
    ] == [0]
    assert sum(comparison_counts) < 5 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.jaccard_components(documents(spark, [])).collect() == []
