"""Interpolated Kneser-Ney bigram models for multiple text classes, with a shared final backoff distribution."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

DISCOUNT = 0.75


class BigramModels(NamedTuple):
    """Log-space parameters with one column per class. ``pairs`` holds ``history * n_tokens + token``, sorted ascending."""

    pairs: np.ndarray
    of_pair: np.ndarray
    backoff_weight: np.ndarray
    of_token: np.ndarray

    def log_probabilities(self, history: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return the per-class log probability of each token given its history."""
        bigram_keys = history * len(self.of_token) + token
        indices = np.searchsorted(self.pairs, bigram_keys)
        log_probs = self.of_pair.take(indices, axis=0)
        unseen = np.flatnonzero(self.pairs[indices] != bigram_keys)
        log_probs[unseen] = (
            self.backoff_weight[history[unseen]] + self.of_token[token[unseen]]
        )
        return log_probs


def fit_bigram_models(
    counts_df: DataFrame,
    classes: Sequence[str],
    n_tokens: int,
    max_pairs: int | None = None,
) -> BigramModels:
    """Fit models from ``counts_df``, which has one row per ``history`` and ``token`` and one count column per class.

    Each class backs off from its discounted bigram counts to its continuation counts (the number of distinct histories
    a token follows), and then to the continuation counts pooled over all classes. Tokens too rare to discriminate
    between classes therefore get about the same probability in each. All bigrams are kept unless ``max_pairs`` limits
    them to the most frequent, in which case the pruned probability mass goes to the backoff distribution.
    """

    def stack_columns(table: pa.Table, names: Sequence[str]) -> np.ndarray:
        return np.stack([table[name].to_numpy() for name in names], axis=1)

    def collect_dense_matrix(agg_df: DataFrame) -> np.ndarray:
        table = agg_df.toArrow()
        dense = np.zeros((n_tokens, table.num_columns - 1))
        dense[table[0].to_numpy()] = stack_columns(table, table.column_names[1:])
        return dense

    continuation_aggs = [count_if(col(name) > 0).alias(name) for name in classes]
    continuations = collect_dense_matrix(
        counts_df.groupBy("token").agg(*continuation_aggs, count("*"))
    )
    class_counts = continuations[:, :-1]
    pooled_counts = continuations[:, -1:] + 1
    discounted_probs = np.maximum(class_counts - DISCOUNT, 0) / np.maximum(
        class_counts.sum(axis=0), 1
    )
    unigram_probs = (
        discounted_probs
        + (1 - discounted_probs.sum(axis=0)) * pooled_counts / pooled_counts.sum()
    )

    history_totals = collect_dense_matrix(counts_df.groupBy("history").sum(*classes))
    if max_pairs is not None:
        counts_df = counts_df.orderBy(
            sum(map(col, classes)).desc(), "history", "token"
        ).limit(max_pairs)
    bigrams = counts_df.toArrow().sort_by(
        [("history", "ascending"), ("token", "ascending")]
    )
    history, token = stack_columns(bigrams, ["history", "token"]).T
    discounted_probs = np.maximum(
        stack_columns(bigrams, classes) - DISCOUNT, 0
    ) / np.maximum(history_totals[history], 1)
    backoff_weight = np.ones_like(history_totals)
    np.subtract.at(backoff_weight, history, discounted_probs)
    bigram_probs = discounted_probs + backoff_weight[history] * unigram_probs[token]

    # Append a sentinel larger than any real key so that searchsorted always returns a valid index.
    bigram_keys = np.append(history * n_tokens + token, n_tokens * n_tokens)
    return BigramModels(
        bigram_keys,
        np.pad(np.log(bigram_probs), [(0, 1), (0, 0)]),
        np.log(backoff_weight),
        np.log(unigram_probs),
    )
