"""Score toxicity by comparing a text's likelihood under a toxic and an ordinary Kneser-Ney language model.

Toxic examples are scarce, so noise would dominate the differences between two full-vocabulary models. The vocabulary
is therefore limited to selected features (``expressions``): whole words or stems that are significantly more frequent
in toxic documents. All other words map to one out-of-vocabulary (OOV) token, which pools their counts in each class.
A rare inflection of an insult is counted under its stem.
"""

import string
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exp,
    lit,
    try_divide,
    when,
)

from millrace.llm import frames
from millrace.llm.arrays import run_start_mask
from millrace.llm.kneser_ney import BigramModels, fit_bigram_models
from millrace.llm.text import slice_batches
from millrace.session import Scratch

CLASSES = ("toxic", "ordinary")
PUNCTUATION = string.punctuation + "¡«»¿‘’“”„…"
STEM_LENGTHS = range(3, 8)
MAX_BATCH_BYTES = 4 << 20

# Per class, the number of documents that contain a word form at least once, and more than once.
DOC_FREQUENCY_COLUMNS = (*CLASSES, "toxic_again", "ordinary_again")

# Minimum ratio of a feature's relative document frequency in the toxic class to that in the ordinary class.
MIN_RATE_RATIO = 4.0

# Added to the word count during length normalisation, so that one word cannot dominate a short text's score.
LENGTH_OFFSET = 200

CALIBRATION_DIGITS = 4
NEWTON_STEPS = 50


class ToxicityModel(NamedTuple):
    """Features (most significant first; whole words end in a space), broadcast models and calibration parameters."""

    expressions: list[str]
    shared: Broadcast
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratio(self, text: Column) -> Column:
        """Return the length-normalised toxic-to-ordinary log-likelihood ratio; 0 for null text or no words."""
        model_broadcast = self.shared

        @arrow_udf("double")
        def toxic_log_ratio(texts: pa.Array) -> pa.Array:
            expressions, tables = model_broadcast.value
            batches = slice_batches([pa.record_batch({"text": texts})], MAX_BATCH_BYTES)
            ratios = [
                _compute_log_likelihood_ratios(
                    batch["text"], expressions, BigramModels(*tables)
                )
                for batch in batches
            ]
            return pa.array(np.concatenate([[], *ratios]))

        return toxic_log_ratio(text.cast("string"))

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. It depends only on the text and is never null."""
        return 1 / (1 + exp(-self.slope * self.log_ratio(text) - self.intercept))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 1_000_000
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) joined to binary ``labels`` (``doc_id``, ``toxic``).

    Uses all labelled rows, or a sample of about ``max_examples`` if there are more. The models are broadcast to the
    executors without pruning: they keep every selected feature and every observed bigram.

    Rows with a null id, text or label are dropped. Texts are deduplicated and treated as toxic if any duplicate is
    labelled toxic. With no toxic examples, including on empty input, every score is 0.
    """
    labels_df = (
        labels.select(frames.doc_id(), (col("toxic").cast("int") > 0).alias("is_toxic"))
        .dropna()
        .distinct()
    )
    labels_df = labels_df.filter(
        frames.hash_sample(col("doc_id"), max_examples, labels_df.count())
    )
    texts = (
        docs.select(frames.doc_id(), frames.text())
        .dropna()
        .join(broadcast(labels_df), "doc_id")
    )

    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.store(
            texts.groupBy("text").agg(F.max("is_toxic").alias("is_toxic"))
        )
        expressions = _select_features(examples)
        schema = "history long, token long, toxic long, ordinary long"
        counts = _sum_counts(
            frames.map_batches(examples, schema, _count_pairs, expressions),
            "history",
            "token",
        )
        models = fit_bigram_models(scratch.store(counts), CLASSES, len(expressions) + 1)
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (expressions, tuple(models))
        )
        return _calibrate_model(
            ToxicityModel(expressions.to_pylist(), model_broadcast), examples
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the toxicity ``score`` of the full ``text`` and a ``predicted`` label (1 or 0) to each row of ``docs``.

    A score equal to ``threshold`` predicts 1. Null and empty texts are scored with a log-likelihood ratio of 0.
    Rows are scored independently without a shuffle, so duplicates get the same score and empty input gives empty
    output. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored_df = docs.withColumn("score", model.score(col("text")))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _select_features(examples: DataFrame) -> pa.Array:
    """Select word forms by a G-test on the per-class counts of documents with zero, one or multiple occurrences.

    Using document frequencies stops a single repetitive text from making a word form significant. The threshold is the
    Bayesian information criterion penalty, which grows with the sample size, as do the chances of a false positive.
    """
    n_toxic, n_ordinary = examples.agg(
        count_if("is_toxic"), count_if(~col("is_toxic"))
    ).first()
    if not (n_toxic and n_ordinary):
        return pa.array([], pa.string())
    schema = ", ".join(
        ["spelling string", *(f"{name} long" for name in DOC_FREQUENCY_COLUMNS)]
    )
    doc_frequencies = _sum_counts(
        frames.map_batches(examples, schema, _count_spellings), "spelling"
    )
    toxic, ordinary, toxic_repeated, ordinary_repeated = map(col, DOC_FREQUENCY_COLUMNS)

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        return sum(
            when(n > 0, n * F.log(try_divide(n, n_pos + n_neg))).otherwise(0.0)
            for n in (n_pos, n_neg)
        )

    g_stat = 2 * (
        log_likelihood(n_toxic - toxic, n_ordinary - ordinary)
        + log_likelihood(toxic - toxic_repeated, ordinary - ordinary_repeated)
        + log_likelihood(toxic_repeated, ordinary_repeated)
        - log_likelihood(lit(n_toxic), lit(n_ordinary))
    )
    candidates = doc_frequencies.filter(
        toxic / n_toxic >= MIN_RATE_RATIO * ordinary / n_ordinary
    )
    significant = candidates.withColumn("evidence", g_stat).filter(
        col("evidence") >= 2 * log(n_toxic + n_ordinary)
    )
    features = significant.select("spelling", "evidence").toArrow()
    return features.sort_by([("evidence", "descending"), ("spelling", "ascending")])[
        "spelling"
    ].combine_chunks()


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit Platt scaling on a histogram of the examples' log-likelihood ratios. Soft targets keep the slope finite."""
    ratio = F.round(model.log_ratio(col("text")), CALIBRATION_DIGITS).alias("ratio")
    bins = (
        examples.select(ratio, "is_toxic")
        .groupBy("ratio")
        .agg(count_if("is_toxic"), count("*"))
    )
    ratios, toxic, total = (
        column.to_numpy() for column in bins.toArrow().sort_by("ratio").columns
    )
    if not toxic.any():
        return model._replace(slope=0.0, intercept=-np.inf)
    ordinary = total - toxic
    target = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + ordinary / (
        ordinary.sum() + 2
    )
    design_matrix = np.stack([ratios, np.ones_like(ratios)], axis=1)

    def log_loss(coefficients: np.ndarray) -> float:
        return (
            total @ np.logaddexp(0, design_matrix @ coefficients)
            - target @ design_matrix @ coefficients
        )

    coefficients = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probabilities = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        hessian = (
            design_matrix.T
            * (total * probabilities * (1 - probabilities))
            @ design_matrix
        )
        step = np.linalg.lstsq(
            hessian, design_matrix.T @ (target - total * probabilities)
        )[0]
        coefficients = min(
            (coefficients + step / 4**damping for damping in range(8)), key=log_loss
        )
    return model._replace(
        slope=float(coefficients[0]), intercept=float(coefficients[1])
    )


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts.columns if name not in keys)
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each word's document index and id, and each distinct word's stems (null if too short) and full form."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    raw_words = word_lists.flatten().dictionary_encode()
    normalized = pc.utf8_trim(
        pc.utf8_lower(raw_words.dictionary.cast(pa.string())), PUNCTUATION
    ).dictionary_encode()
    words = normalized.dictionary
    lengths = pc.utf8_length(normalized.dictionary).to_numpy()
    stems = [
        pc.if_else(lengths >= size, pc.utf8_slice_codeunits(words, 0, size), None)
        for size in STEM_LENGTHS
    ]
    word_ids = normalized.indices.to_numpy()[raw_words.indices.to_numpy()]
    is_word = (lengths > 0)[word_ids]
    doc_idx = pc.list_parent_indices(word_lists).to_numpy()
    return (
        doc_idx[is_word],
        word_ids[is_word].astype(np.int64),
        [*stems, pc.binary_join_element_wise(words, "", " ")],
    )


def _count_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, MAX_BATCH_BYTES):
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
        doc_idx, word_ids, word_forms = _tokenize(batch["text"])
        for encoded in map(pc.dictionary_encode, word_forms):
            form_doc_keys = (
                encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[word_ids]
                * len(batch)
                + doc_idx
            )
            unique_keys, counts = np.unique(
                form_doc_keys[form_doc_keys >= 0], return_counts=True
            )
            form_ids, row_idx = np.divmod(unique_keys, len(batch))
            doc_freqs = _count_by_class(
                form_ids, is_toxic[row_idx], len(encoded.dictionary)
            )
            repeat_freqs = _count_by_class(
                form_ids[counts > 1],
                is_toxic[row_idx[counts > 1]],
                len(encoded.dictionary),
            )
            yield pa.record_batch(
                [encoded.dictionary, *doc_freqs, *repeat_freqs],
                ["spelling", *DOC_FREQUENCY_COLUMNS],
            )


def _extract_bigrams(
    texts: pa.Array, expressions: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's document index, previous token and own token (its top-ranked feature, or the OOV token)."""
    doc_idx, word_ids, word_forms = _tokenize(texts)
    oov_token = len(expressions)
    ranks = (
        pc.index_in(pa.concat_arrays(word_forms), expressions)
        .fill_null(oov_token)
        .to_numpy()
    )
    token = ranks.reshape(len(word_forms), -1).min(axis=0).astype(np.int64)[word_ids]
    return (
        doc_idx,
        np.where(run_start_mask(doc_idx), oov_token, np.roll(token, 1)),
        token,
    )


def _count_pairs(
    batches: Iterator[pa.RecordBatch], expressions: pa.Array
) -> Iterator[pa.RecordBatch]:
    vocab_size = len(expressions) + 1
    for batch in slice_batches(batches, MAX_BATCH_BYTES):
        doc_idx, history, token = _extract_bigrams(batch["text"], expressions)
        encoded = pa.array(history * vocab_size + token).dictionary_encode()
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[doc_idx]
        history, token = np.divmod(encoded.dictionary.to_numpy(), vocab_size)
        counts = _count_by_class(encoded.indices.to_numpy(), is_toxic, len(token))
        yield pa.record_batch([history, token, *counts], ["history", "token", *CLASSES])


def _count_by_class(
    codes: np.ndarray, is_toxic: np.ndarray, n_codes: int
) -> tuple[np.ndarray, np.ndarray]:
    toxic = np.bincount(codes[is_toxic], minlength=n_codes)
    return toxic, np.bincount(codes, minlength=n_codes) - toxic


def _compute_log_likelihood_ratios(
    texts: pa.Array, expressions: pa.Array, models: BigramModels
) -> np.ndarray:
    doc_idx, history, token = _extract_bigrams(texts, expressions)
    toxic, ordinary = models.log_probabilities(history, token).T
    return np.bincount(doc_idx, toxic - ordinary, len(texts)) / (
        np.bincount(doc_idx, minlength=len(texts)) + LENGTH_OFFSET
    )
