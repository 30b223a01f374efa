"""Tests for the corpus pipeline. The toxic terms are made-up words."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from millrace.session import truncate_lineage
from tests.compare import assert_rows, collect_rows
from tests.crashes import losing_executors
from tests.llm.corpus import (
    document,
    documents,
    documents_table,
    encode,
    edge_case_documents,
    random_text,
    words_of,
)

CLEAN_DOCS = [
    document(
        n,
        f"{random_text(n, 60)}\n{random_text(-n - 0.5, 60)}",
        source=f"source {n % 3}",
    )
    for n in range(1, 61)
]
TOXIC_DOCS = [
    document(n, f"{random_text(n, 30)} zorp {random_text(n + 0.5, 30)} zorp")
    for n in range(100, 116)
]
EXACT_DUPLICATE_DOC = document(200, CLEAN_DOCS[0]["text"])
DUPLICATE_LINE_DOC = document(201, f"{random_text(201, 60)}\n{random_text(2, 60)}")
NEAR_DUPLICATE_DOC = document(202, CLEAN_DOCS[2]["text"].replace("\n", " ") + " more")
ROWS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    EXACT_DUPLICATE_DOC,
    DUPLICATE_LINE_DOC,
    NEAR_DUPLICATE_DOC,
    *edge_case_documents(),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(documents_table(ROWS), path / "documents.parquet")
    labels = [
        {"doc_id": row["doc_id"], "toxic": int(row in TOXIC_DOCS)}
        for row in CLEAN_DOCS[:40] + TOXIC_DOCS[:12]
    ]
    pq.write_table(pa.Table.from_pylist(labels), path / "labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def after(spark, folder):
    stage_outputs = {
        "start": (docs_df := spark.read.parquet(f"{folder}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = truncate_lineage(stage(spark, docs_df, folder))
    return stage_outputs


def ids(docs_df):
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_all_stages_except_packing_preserve_schema(after):
    assert all(
        docs_df.dtypes == after["start"].dtypes
        for name, docs_df in after.items()
        if name != "packing"
    )


def test_toxicity_stage_drops_only_toxic_documents(after):
    assert_rows(
        after["toxicity"],
        collect_rows(documents_table(row for row in ROWS if row not in TOXIC_DOCS)),
    )


def test_line_dedup_removes_duplicate_lines_and_drops_emptied_documents(after):
    deduplicated_doc = document(201, random_text(201, 60))
    expected = [
        deduplicated_doc if row is DUPLICATE_LINE_DOC else row
        for row in ROWS
        if row not in [*TOXIC_DOCS, EXACT_DUPLICATE_DOC]
    ]
    assert_rows(after["line_dedup"], collect_rows(documents_table(expected)))


def test_keeps_one_document_per_near_duplicate_group(after):
    assert ids(after["line_dedup"]) - ids(after["near_duplicates"]) == {202: 1, 9050: 1}


def test_mixing_samples_whole_documents_at_most_twice(after):
    input_counts, mixed_counts = (
        Counter(collect_rows(after[name])) for name in ("near_duplicates", "mixing")
    )
    assert set(mixed_counts) <= set(input_counts) and max(mixed_counts.values()) == 2
    assert all(words_of(text) for _, text, *_ in mixed_counts)


def test_packing_preserves_token_counts_of_mixed_documents(after):
    expected_counts = Counter()
    packed_counts = Counter()
    for row in after["mixing"].collect():
        expected_counts[row.doc_id] += len(encode(row.text)) + 1
    for piece in after["packing"].collect():
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == expected_counts


def test_output_is_unchanged_by_executor_loss_after_each_step(spark, folder, after):
    with losing_executors(spark):
        assert_rows(corpus_pipeline.run(spark, folder), collect_rows(after["packing"]))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, folder, after, name, stage
):
    result = stage(spark, documents(spark, []), folder)
    assert (result.dtypes, result.collect()) == (after[name].dtypes, [])
