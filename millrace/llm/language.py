"""Identify the language of web pages with naive Bayes, using their text, HTML markup and URL."""

import html
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    zip_with,
)

from millrace.llm import frames
from millrace.llm.arrays import to_list_array
from millrace.llm.text import SPACE, slice_batches, to_newline_terminated_bytes
from millrace.operators.spread import salted_join
from millrace.session import truncate_lineage

MAX_LANGUAGES = 256
FEATURE_BITS = 16
NO_FEATURE = 1 << FEATURE_BITS
FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else SPACE for byte in range(256)
)

# Each letter appears in three trigrams, which naive Bayes would otherwise treat as independent observations.
TEXT_WEIGHT = 1 / 3

# Prior probability that a declared language is correct, and the strength of that prior as a pseudo-count of pages.
DECLARED_ACCURACY = 0.9
DECLARED_STRENGTH = 10

BOILERPLATE_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|/?[a-z!?][^<>]*+>)"
DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# Matches the top-level domain, or the last two labels for country-code second-level domains such as "co.uk".
SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"


class TextModel(NamedTuple):
    """Log-probabilities of hashed byte trigrams, with one row per entry in ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_text_model(examples: DataFrame, examples_per_language: int = 5000) -> TextModel:
    """Fit a model on about ``examples_per_language`` full texts per ``lang``, ignoring null texts and labels."""
    labelled = examples.select(
        frames.text(), col("lang").cast("string").alias("lang")
    ).filter("lang IS NOT NULL")
    label_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different labels")
    counts = np.full((len(label_counts), NO_FEATURE), 0.5)
    if label_counts:
        label_index = (
            array_position(lit(list(label_counts)), col("lang")).cast("int") - 1
        )
        is_sampled = frames.hash_sample(
            col("text"),
            examples_per_language,
            get(lit(list(label_counts.values())), label_index),
        )
        sample = (
            labelled.filter(is_sampled)
            .select("text", label_index.alias("language"))
            .distinct()
        )
        partial_counts = frames.map_batches(
            sample, "cell long, count long", _count_trigrams
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts.flat[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return TextModel(list(label_counts), np.pad(log_probabilities, [(0, 0), (0, 1)]))


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict a ``language`` and ``confidence`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The posterior is the product of three terms:

    - the likelihood of the visible text under ``model``, whose argmax is returned as ``text_language``;
    - the likelihood of the ``declared_language``, based on how often pages in each language declare it in this corpus;
    - a prior from the other pages on the ``host``, whose argmax is ``prior_language``. It is smoothed hierarchically
      towards the rest of the domain, then the domain ``suffix``, then the corpus, with a pseudo-count of ``smoothing``
      pages at each level. Each page is excluded from its own prior (leave-one-out).

    The last two terms are estimated without labels, by summing the text-only probabilities of each page.

    Missing signals are skipped: a page with null or empty HTML is classified by its URL, and a declared language
    unknown to the model is ignored. Pages without a parsable URL are grouped as one host. Pages are never truncated.
    Ties are broken by language name, and a model with no languages yields nulls. Duplicate rows are each counted and
    returned, other columns are ignored, and empty input produces empty output.
    """
    languages = model.languages or [None]
    log_probabilities = (
        model.log_probabilities
        if model.languages
        else np.zeros((1, NO_FEATURE + 1), np.float32)
    )
    labels = lit(languages).cast("array<string>")
    signals = truncate_lineage(
        _extract_language_signals(
            pages, pages.sparkSession.sparkContext.broadcast(log_probabilities)
        )
    )
    signals = signals.withColumn(
        "claim", coalesce(array_position(labels, col("declared_language")), lit(0))
    )

    # One row per declared language plus one for undeclared pages, so this table is safe to broadcast at any scale.
    declarations = truncate_lineage(
        _estimate_declaration_likelihoods(signals, len(languages))
    )
    scored = salted_join(
        signals,
        _aggregate_host_votes(signals, len(languages)),
        ["host"],
        by=["page_id"],
    )
    scored = scored.join(broadcast(declarations), "claim")

    scored = scored.withColumn(
        "prior", array_repeat(lit(1 / len(languages)), len(languages))
    )
    for parent_col, child_col in pairwise(
        ["corpus_votes", "suffix_votes", "domain_votes", "host_votes", "votes"]
    ):
        sibling_votes = zip_with(
            parent_col,
            child_col,
            lambda parent, child: greatest(parent - child, lit(0.0)),
        )
        scored = _with_normalized_weights(
            scored,
            "prior",
            zip_with(sibling_votes, "prior", lambda n, p: n + smoothing * p),
        )
    scored = _with_normalized_weights(
        scored,
        "posterior",
        _elementwise_product("prior", "text_likelihood", "claim_likelihood"),
    )

    def argmax_language(scores_col: str) -> Column:
        return element_at(
            labels, array_position(scores_col, array_max(scores_col)).cast("int")
        )

    return scored.select(
        "page_id",
        nullif("host", lit("")).alias("host"),
        nullif("suffix", lit("")).alias("suffix"),
        "declared_language",
        when(array_max("votes") > 0, argmax_language("votes")).alias("text_language"),
        argmax_language("prior").alias("prior_language"),
        argmax_language("posterior").alias("language"),
        when(lit(bool(model.languages)), array_max("posterior")).alias("confidence"),
    )


def _extract_language_signals(
    pages: DataFrame, log_probabilities: Broadcast
) -> DataFrame:
    markup = col("html").cast("string")
    declared = (
        nullif(regexp_extract(markup, pattern, 1), lit(""))
        for pattern in DECLARED_LANGUAGE_PATTERNS
    )
    parsed = pages.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce(regexp_extract(lower("url"), HOST_PATTERN, 1), lit("")).alias("host"),
        lower(coalesce(*declared)).alias("declared_language"),
        regexp_replace(markup, BOILERPLATE_PATTERN, " ").alias("text"),
    )
    schema = "page_id long, host string, declared_language string, text_likelihood array<double>, votes array<double>"
    return frames.map_batches(parsed, schema, _weigh_texts, log_probabilities)


def _estimate_declaration_likelihoods(
    signals: DataFrame, n_languages: int
) -> DataFrame:
    """Estimate P(declaration | language) for each declaration (``claim``) and attach corpus-wide vote totals."""
    declarations = signals.groupBy("claim").agg(
        _elementwise_sum("votes", n_languages).alias("votes")
    )
    declared_index = col("claim")
    global_window = Window.partitionBy()
    likelihoods, totals = [], []
    for language in range(n_languages):
        votes = col("votes")[language]
        prior = when(declared_index == language + 1, DECLARED_ACCURACY).otherwise(
            (1 - DECLARED_ACCURACY) / n_languages
        )
        declared_total = F.sum(when(declared_index > 0, votes)).over(global_window)
        likelihood = (votes + DECLARED_STRENGTH * prior) / (
            declared_total + DECLARED_STRENGTH
        )
        likelihoods.append(when(declared_index > 0, likelihood).otherwise(1.0))
        totals.append(F.sum(votes).over(global_window))
    return declarations.select(
        "claim",
        array(likelihoods).alias("claim_likelihood"),
        array(totals).alias("corpus_votes"),
    )


def _aggregate_host_votes(signals: DataFrame, n_languages: int) -> DataFrame:
    """Return one row per host with vote totals at the host, domain and suffix levels."""
    hosts = signals.groupBy("host").agg(
        _elementwise_sum("votes", n_languages).alias("host_votes")
    )
    patterns = {
        "domain": rf"(?:^|\.)((?:[^.]+\.)?{SUFFIX_PATTERN})",
        "suffix": rf"(?:^|\.)({SUFFIX_PATTERN})",
    }
    hosts = truncate_lineage(
        hosts.withColumns(
            {
                name: regexp_extract("host", pattern, 1)
                for name, pattern in patterns.items()
            }
        )
    )
    enriched = hosts
    for level in patterns:
        totals = hosts.groupBy(level).agg(
            _elementwise_sum("host_votes", n_languages).alias(f"{level}_votes")
        )
        enriched = salted_join(enriched, totals, [level], by=["host"])
    return enriched


def _elementwise_sum(column: str, length: int) -> Column:
    return array([F.sum(col(column)[index]) for index in range(length)])


def _elementwise_product(first: str, *others: str) -> Column:
    return (
        zip_with(first, _elementwise_product(*others), lambda a, b: a * b)
        if others
        else col(first)
    )


def _with_normalized_weights(df: DataFrame, name: str, weights: Column) -> DataFrame:
    normalized = aggregate(
        name,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(name, lambda w: w / total),
    )
    return df.withColumn(name, weights).withColumn(name, normalized)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centred on each byte (``NO_FEATURE`` for non-letters) and the offsets of each text."""
    data, offsets = to_newline_terminated_bytes(pc.utf8_lower(texts))
    letters = np.frombuffer(
        b" " + data.tobytes().translate(LETTERS_ONLY) + b" ", np.uint8
    ).astype(np.uint32)
    hashed = (
        (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * FIBONACCI_MULTIPLIER
    ) >> (32 - FEATURE_BITS)
    return np.where(letters[1:-1] == SPACE, NO_FEATURE, hashed).astype(np.intp), offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features, offsets = _extract_trigrams(batch["text"])
        flat_indices = (
            np.repeat(batch["language"].to_numpy() * NO_FEATURE, np.diff(offsets))
            + features
        )
        counts = np.bincount(flat_indices[features != NO_FEATURE])
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )


def _weigh_texts(
    batches: Iterator[pa.RecordBatch], log_probabilities: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Compute per-language likelihoods normalized to sum to 1. ``votes`` is the same, or zeros if a page has no letters."""
    log_prob_matrix = log_probabilities.value
    for batch in slice_batches(batches):
        features, offsets = _extract_trigrams(
            pa.array([html.unescape(text or "") for text in batch["text"].to_pylist()])
        )
        log_likelihood = np.stack(
            [
                np.add.reduceat(row[features], offsets[:-1], dtype=np.float64)
                for row in log_prob_matrix
            ],
            axis=1,
        )
        likelihood = np.exp(
            TEXT_WEIGHT * (log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        )
        likelihood /= likelihood.sum(axis=1, keepdims=True)
        scored = batch.drop_columns("text")
        for name, values in ("text_likelihood", likelihood), (
            "votes",
            likelihood * log_likelihood.any(axis=1, keepdims=True),
        ):
            scored = scored.append_column(
                name,
                to_list_array(
                    values.ravel(), np.full(len(batch), len(log_prob_matrix))
                ),
            )
        yield scored
