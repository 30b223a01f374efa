import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import upper

from millrace.llm.quality import SIGNALS, fit_beta_prior, evaluate_quality_by_host
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    make_documents,
    edge_case_documents,
    random_text,
    words_of,
)

GOOD = random_text("good", 40)
SPAM = random_text("spam", 40).replace(" ", " $$$ ")


def compute_expected_signals(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_signals_match_reference_implementation(spark):
    rng = random.Random(4)
    fragments = ["a ", "a ", "b ", "é#", "\n", "\r\n", " ", "<😀>"]
    boundary_texts = [
        random_text(0, 9),
        random_text(0, 10),
        *(
            f"{random_text(1, 5)} {random_text(2, n)} {random_text(1, 5)}"
            for n in (39, 40)
        ),
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)
    ] + boundary_texts
    rows = make_documents(texts) + edge_case_documents()
    result = evaluate_quality_by_host(documents(spark, rows)).select(
        "doc_id", *SIGNALS, "base_failed"
    )
    assert_rows(
        result,
        [(row["doc_id"], *compute_expected_signals(row["text"])) for row in rows],
    )


def test_rejects_good_documents_from_large_but_not_small_low_quality_hosts(spark):
    texts_by_host = {
        f"fine {n}": [GOOD] * 95 + [SPAM] * 4 + ["short"] for n in range(12)
    }
    texts_by_host |= {
        "large": [GOOD] * 20 + [SPAM] * 40,
        "small": [GOOD] + [SPAM] * 2,
        None: [GOOD] + ["short"] * 30,
    }
    rows = [
        row
        for host, texts in texts_by_host.items()
        for row in make_documents(texts, lang=host)
    ]
    result = evaluate_quality_by_host(
        documents(spark, rows), host=upper("lang")
    ).collect()
    assert Counter(row.host for row in result if row.kept) == {
        **{f"FINE {n}": 99 for n in range(12)},
        "SMALL": 3,
    }
    failure_rates = {row.host: row.host_failure_rate for row in result}
    assert (
        0.05
        < failure_rates["FINE 0"]
        < failure_rates["SMALL"]
        < 0.5
        < failure_rates["LARGE"]
        < 2 / 3
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(5)
    doc_counts = rng.integers(1, 200, 4000)
    host_stats = pa.table(
        {
            "docs": doc_counts,
            "bad": rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts))),
        }
    )
    assert fit_beta_prior(spark.createDataFrame(host_stats)) == pytest.approx(
        (0.2, 20), rel=0.1
    )


def test_accepts_failure_rate_at_threshold_and_handles_empty_input(spark):
    assert [
        row.kept
        for row in evaluate_quality_by_host(
            documents(spark, make_documents([GOOD, SPAM]))
        ).collect()
    ] == [True, True]
    assert evaluate_quality_by_host(documents(spark, [])).collect() == []
