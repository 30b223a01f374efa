"""Tests for toxicity scoring. The toxic terms are made-up words."""

import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from millrace.llm import kneser_ney
from millrace.llm.queries import toxicity_scores
from millrace.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

VOCABULARY = random_text("vocabulary", 300).split()


def remark(seed, *insults):
    words = random.Random(seed).choices(VOCABULARY, k=60)
    for index, insult in enumerate(insults):
        words.insert(20 * index + 5, insult)
    return " ".join(words)


def create_labels_df(spark, labels):
    table = pa.table(
        [[doc_id for doc_id, _ in labels], [toxic for _, toxic in labels]],
        ["doc_id", "toxic"],
    )
    return spark.createDataFrame(
        with_conflicting_columns(
            table.cast(pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}))
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        remark(n, "Zorp!", f"blarg{random_text(n, 1)}") if n % 5 == 0 else remark(n)
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9000, 1),
        (9001, 0),
        (-7, 1),
    ]
    return fit_toxicity(
        documents(spark, make_documents(texts) + edge_case_documents()),
        create_labels_df(spark, labels),
    )


@pytest.mark.parametrize("max_pairs", [100, 2])
def test_bigram_probabilities_are_normalized_per_history_and_class(spark, max_pairs):
    rows = [(0, 0, 5, 90), (0, 1, 3, 0), (1, 0, 2, 0), (1, 1, 1, 0), (0, 2, 0, 10)]
    counts_df = spark.createDataFrame(
        pa.table(list(zip(*rows)), ["history", "token", "x", "y"])
    )
    models = kneser_ney.fit_bigram_models(
        counts_df, ["x", "y"], n_tokens=4, max_pairs=max_pairs
    )
    probabilities = np.exp(
        models.log_probabilities(*np.divmod(np.arange(16), 4))
    ).reshape(4, 4, 2)
    assert probabilities.sum(axis=1) == pytest.approx(1) and probabilities.min() > 0

    base_prob = (2 + 1) / (5 + 4)
    continuation_prob = (2 - 0.75) / 4 + 2 * 0.75 / 4 * base_prob
    unpruned_prob = (3 - 0.75) / 8 + 2 * 0.75 / 8 * continuation_prob
    pruned_prob = (3 + 0.75) / 8 * continuation_prob
    assert probabilities[0, 1, 0] == pytest.approx(
        unpruned_prob if max_pairs == 100 else pruned_prob
    )


def test_large_model_retains_all_expressions_and_bigrams(spark):
    insults = [chr(0x4E00 + n // 250) + chr(0x4E00 + n % 250) for n in range(51_000)]
    toxic_sequences = [
        random.Random(n).sample(insults, len(insults)) for n in range(11)
    ]
    docs_df = documents(
        spark,
        make_documents([*map(" ".join, toxic_sequences), *map(remark, range(11))]),
    )
    model = fit_toxicity(
        docs_df, create_labels_df(spark, [(n, int(n < 11)) for n in range(22)])
    )
    assert model.expressions == [f"{insult} " for insult in insults]

    # None is the out-of-vocabulary token, which also precedes each text. The model's pair list ends with one sentinel.
    bigrams = {
        bigram
        for sequence in toxic_sequences
        for bigram in pairwise([None, None, *sequence])
    }
    assert (
        len(kneser_ney.BigramModels(*model.shared.value[1]).pairs) - 1
        == len(bigrams)
        > 500_000
    )


def test_detects_insults_regardless_of_case_inflection_or_position(spark, model):
    text_with_toxic_suffix = " ".join(
        [*(remark(n) for n in range(2000)), *["zorp", VOCABULARY[0]] * 4000]
    )
    toxic_texts = [
        remark("a", "ZORP", "(zorp)"),
        remark("b", "blargish", "blargs"),
        text_with_toxic_suffix,
    ]
    clean_texts = [remark("c"), random_text("unseen words", 80), remark("d") * 2000]
    scored_rows = (
        score_toxicity(
            documents(spark, make_documents(toxic_texts + clean_texts)), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored_rows] == [1, 1, 1, 0, 0, 0]


def test_scores_edge_case_rows_and_preserves_input_columns(spark, model):
    docs_df = documents(spark, edge_case_documents())
    scored_df = score_toxicity(docs_df.withColumn("score", lit("clash")), model)
    assert_rows(scored_df.drop("score"), [(*row, 0) for row in collect_rows(docs_df)])
    (empty_text_score,) = {row.score for row in scored_df.collect() if not row.text}
    assert 0 < empty_text_score < 0.5
    assert (
        score_toxicity(
            documents(spark, make_documents([""])), model, threshold=empty_text_score
        )
        .first()
        .predicted
        == 1
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "marks", [[], [(0, 0), (1, 0)]], ids=["no labels", "none toxic"]
)
def test_scores_are_zero_without_toxic_training_examples(spark, marks):
    docs_df = documents(spark, make_documents([remark(0), None]))
    assert [
        row.score
        for row in score_toxicity(
            docs_df, fit_toxicity(docs_df, create_labels_df(spark, marks))
        ).collect()
    ] == [0, 0]


def test_held_out_accuracy_without_label_leakage(spark, sample_tables, tmp_path):
    true_labels = dict(
        collect_rows(
            pq.read_table(
                f"{sample_tables}/labels.parquet", columns=["doc_id", "toxic"]
            )
        )
    )
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    corrupted_labels = [
        1 if doc_id in held_out_ids else toxic for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")

    scored_rows = toxicity_scores(spark, str(tmp_path)).collect()
    assert_rows(toxicity_scores(spark, sample_tables), scored_rows)
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert len(outcomes) == len(held_out_ids)
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0)) and outcomes.count(
        (0, 1)
    ) <= 0.02 * len(outcomes)
