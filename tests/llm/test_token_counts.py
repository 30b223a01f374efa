import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from millrace.llm.token_counts import (
    ALLOCATION_RULES,
    count_field_tokens,
    count_paragraph_tokens,
    count_section_tokens,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    documents_table,
    encode,
    make_documents,
    edge_case_documents,
    random_text,
    tokenizer_file,
)

SPANS_TYPE = pa.list_(
    pa.struct({"label": pa.string(), "from": pa.int32(), "to": pa.int32()})
)


def create_sectioned_documents_df(spark, texts, sections):
    return spark.createDataFrame(
        documents_table(make_documents(texts)).append_column(
            "parts", pa.array(sections, SPANS_TYPE)
        )
    )


def attribute_tokens_to_sections(text, sections, rule, tokenizer):
    token_offsets = encode(text, tokenizer).offsets
    counts = [0] * len(sections)
    crossing_counts = [0] * len(sections)
    for start, end in token_offsets:
        overlaps = {
            n: min(end, section_end) - max(start, section_start)
            for n, (_, section_start, section_end) in enumerate(sections)
        }
        if candidates := [n for n in overlaps if overlaps[n] > 0]:
            counts[
                {
                    "first": candidates[0],
                    "last": candidates[-1],
                    "largest": max(candidates, key=overlaps.get),
                }[rule]
            ] += 1
        for n in candidates:
            crossing_counts[n] += overlaps[n] < end - start
    yield from (
        (n, *section, counts[n], crossing_counts[n], len(token_offsets))
        for n, section in enumerate(sections)
    )
    if sum(counts) < len(token_offsets) or not sections:
        yield None, None, None, None, len(token_offsets) - sum(counts), 0, len(
            token_offsets
        )


@pytest.mark.parametrize("tokenizer", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_section_token_counts_match_brute_force(spark, monkeypatch, rule, tokenizer):
    monkeypatch.setattr("millrace.llm.token_counts.ENCODING_BYTES", 300)
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"international understanding {random_text(n, n)}" for n in range(20)),
    ] * 4
    sections = []
    for text in texts:
        boundaries = sorted(
            rng.randint(0, len(text or "")) for _ in range(rng.randrange(25))
        )
        sections.append(
            [
                (f"at {start}", start, end)
                for start, end in zip(boundaries, boundaries[1:])
                if rng.random() < 0.8
            ]
        )
    result = count_section_tokens(
        create_sectioned_documents_df(spark, texts, sections),
        col("parts"),
        rule,
        tokenizer_file(tokenizer),
    )
    expected = [
        (n, *row)
        for n, text in enumerate(texts)
        for row in attribute_tokens_to_sections(text, sections[n], rule, tokenizer)
    ]
    assert_rows(result, expected)


def test_malformed_sections_are_sorted_clipped_and_made_disjoint(spark):
    malformed_sections = [
        ("late", 5, 99),
        None,
        ("open", 2, None),
        (None, -4, 7),
        ("backwards", 9, 1),
    ]
    result = count_section_tokens(
        create_sectioned_documents_df(
            spark, ["one two three", "one"], [malformed_sections, None]
        ),
        col("parts"),
    )
    assert_rows(
        result.select("doc_id", "section", "start", "end", "n_tokens"),
        [
            (0, None, 0, 7, 2),
            (0, "late", 7, 13, 1),
            (0, "backwards", 13, 13, 0),
            (1, None, None, None, 1),
        ],
    )


def test_field_tokens_are_counted_after_concatenation(spark):
    records_df = spark.sql(
        "SELECT 1 AS doc_id, 'in' AS title, string(null) AS summary, 'formation age' AS text"
    )
    result = count_field_tokens(records_df, ["title", "summary", "text"], separator="")
    expected = [("title", 0, 1), ("summary", 0, 0), ("text", 2, 1)]
    assert_rows(result.select("section", "n_tokens", "n_crossing"), expected)


def test_paragraph_token_counts_sum_to_document_total(spark):
    rows = edge_case_documents()
    result = count_paragraph_tokens(documents(spark, rows)).collect()
    for doc_id in {row["doc_id"] for row in rows}:
        texts = [row["text"] or "" for row in rows if row["doc_id"] == doc_id]
        doc_sections = [row for row in result if row.doc_id == doc_id]
        assert doc_sections and sum(row.n_tokens for row in doc_sections) == sum(
            len(encode(text)) for text in texts
        )
        if len(texts) == 1:
            paragraphs = [
                texts[0][row.start : row.end] for row in doc_sections if row.section
            ]
            assert paragraphs == list(filter(None, texts[0].split("\n")))
    assert count_paragraph_tokens(documents(spark, [])).collect() == []
