"""Evaluate documents against heuristic quality rules, and score hosts by their documents' failure rate."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from millrace.llm import frames
from millrace.llm.arrays import (
    counts_to_offsets,
    distinct,
    hash_spans,
    splitmix64,
    concat_ranges,
    run_start_mask,
)
from millrace.llm.text import Words, slice_batches
from millrace.operators.spread import salted_join
from millrace.session import truncate_lineage

SYMBOLS = b"#*$%&|<>"
IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
REPEAT_WINDOW = 5
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bounds on the prior strength, as a pseudo-count of documents. The minimum matches a uniform prior; the maximum keeps
# the prior from overwhelming a large host's observed failure rate.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0


class QualityRules(NamedTuple):
    """Quality thresholds. The first two (base rules) reject a document; the rest only affect its host's score."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    min_word_length: int = 2
    max_word_length: int = 15
    max_dup_lines: int = 3


class BetaPrior(NamedTuple):
    mean: float
    strength: float


def evaluate_quality_by_host(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the ``SIGNALS``, failure flags and ``kept`` flag for each row of ``docs`` (``doc_id``, ``text``).

    ``word_chars`` counts code points in words and ``n_symbols`` counts characters in ``SYMBOLS``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in 5-grams that occur
    more than once. ``base_failed`` is true if a base rule fails, and ``rules_failed`` is true if any rule fails.

    Failures are aggregated by ``host``. ``host_failure_rate`` is the posterior mean under a beta prior fitted to all
    hosts, so a few failures do not exclude a small host. A document is kept if it passes the base rules and that rate
    is less than or equal to ``max_failure_rate``.

    Null and blank texts have no words and therefore fail. Texts are not truncated. Null and empty hosts are grouped
    together. Duplicate rows are each counted and returned, other columns are ignored, and empty input gives empty
    output.
    """
    host_key = coalesce(
        (col(host) if isinstance(host, str) else host).cast("string"), lit("")
    )
    texts_df = docs.select(frames.doc_id(), host_key.alias("host"), frames.text())
    schema = ", ".join(
        ["doc_id long", "host string", *(f"{signal} long" for signal in SIGNALS)]
    )
    signals_df = _with_failure_flags(
        truncate_lineage(frames.map_batches(texts_df, schema, _measure)), rules
    )

    agg_exprs = count("*").alias("docs"), count_if("rules_failed").alias("bad")
    host_stats_df = truncate_lineage(signals_df.groupBy("host").agg(*agg_exprs))
    prior = fit_beta_prior(host_stats_df)
    rate = (col("bad") + prior.mean * prior.strength) / (col("docs") + prior.strength)
    scored_df = salted_join(
        signals_df,
        host_stats_df.select("host", rate.alias("host_failure_rate")),
        ["host"],
        by=["doc_id"],
    )
    is_kept = (
        ~col("base_failed") & (col("host_failure_rate") <= max_failure_rate)
    ).alias("kept")
    return scored_df.select(
        "doc_id",
        *SIGNALS,
        "base_failed",
        is_kept,
        "rules_failed",
        "host",
        "host_failure_rate",
    )


def fit_beta_prior(host_stats_df: DataFrame) -> BetaPrior:
    """Fit a beta prior on true failure rates from each host's ``docs`` and ``bad`` counts (Kleinman, 1973).

    The strength is estimated from overdispersion: the variance between hosts beyond what sampling noise explains.
    """
    n_docs = col("docs").cast("double")
    n_failed = col("bad").cast("double")
    sums = host_stats_df.agg(
        count("*"),
        F.sum(n_docs),
        F.sum(n_failed),
        F.sum(n_docs * n_docs),
        F.sum(n_failed * n_failed / n_docs),
    ).first()
    n_hosts, total_docs, total_failed, sum_sq_sizes, weighted_sum_sq_rates = sums
    if not n_hosts:
        return BetaPrior(0.0, MAX_STRENGTH)
    mean = total_failed / total_docs
    bernoulli_variance = mean * (1 - mean)
    excess_variation = (
        weighted_sum_sq_rates
        - total_docs * mean * mean
        - bernoulli_variance * (n_hosts - 1)
    )
    max_excess_variation = bernoulli_variance * (
        total_docs - sum_sq_sizes / total_docs - (n_hosts - 1)
    )
    if excess_variation <= 0 or max_excess_variation <= 0:
        return BetaPrior(mean, MAX_STRENGTH)
    return BetaPrior(
        mean,
        min(
            max(max_excess_variation / excess_variation - 1, MIN_STRENGTH), MAX_STRENGTH
        ),
    )


def _with_failure_flags(signals_df: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    secondary_failed = (
        (100 * col("n_symbols") > rules.max_symbol_percent * n_words)
        | ~col("word_chars").between(
            rules.min_word_length * n_words, rules.max_word_length * n_words
        )
        | (col("n_dup_lines") > rules.max_dup_lines)
    )
    return signals_df.withColumns(
        {"base_failed": base_failed, "rules_failed": base_failed | secondary_failed}
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        word_bytes = np.diff(
            counts_to_offsets(words.ends - words.starts)[
                counts_to_offsets(words.counts)
            ]
        )
        is_symbol = np.frombuffer(words.data.tobytes().translate(IS_SYMBOL), bool)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "host": batch["host"],
                "n_words": words.counts,
                "word_chars": word_bytes
                - words.per_text(np.flatnonzero(words.data >> 6 == 0b10)),
                "n_symbols": words.per_text(np.flatnonzero(is_symbol)),
                "n_dup_lines": _count_duplicate_lines(words),
                "n_repeat_words": _count_repeated_words(words),
            }
        )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    lines = words.lines()
    keys = hash_spans(words.data, lines.start, lines.end) ^ splitmix64(lines.text)
    order = np.argsort(keys)
    return np.bincount(
        lines.text[order[~run_start_mask(keys[order])]], minlength=len(words.counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, counts = words.windows(REPEAT_WINDOW)
    keys = hashes ^ np.repeat(splitmix64(np.arange(len(counts))), counts)
    order = np.argsort(keys)
    dup_idx = np.flatnonzero(~run_start_mask(keys[order]))
    ngram_starts = concat_ranges(counts_to_offsets(words.counts)[:-1], counts)[
        order[np.concatenate([dup_idx - 1, dup_idx])]
    ]
    return words.per_text(
        words.starts[
            distinct(np.add.outer(ngram_starts, np.arange(REPEAT_WINDOW)).ravel())
        ]
    )
