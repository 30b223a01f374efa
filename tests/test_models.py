import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.analysis.models import LOAD_METRICS, load_regimes, predict_lag_breach
from millrace.plans import health
from millrace.plans.shared_sql import (
    JOB_SAMPLES_CTE,
    STREAM_SAMPLES_CTE,
    aggregate_metric,
)
from millrace.sources.tables import read_table
from tests.builders import timestamp_at, make_dataframe, job_sample, stream_sample
from tests.compare import assert_rows, collect_rows, sql_rows

CASES_SQL = f"""
WITH {STREAM_SAMPLES_CTE}, lags AS (SELECT * FROM stream_samples WHERE metric = 'read_lag_ms')
SELECT DISTINCT stream_name, period_start, EXISTS (
    SELECT 1 FROM lags AS later
    WHERE later.stream_name = lags.stream_name AND later.value > 20000
      AND later.period_start > lags.period_start AND later.period_start <= lags.period_start + INTERVAL 3 MINUTE
) FROM lags
"""


def compute_regime_labels(spark, points):
    rows = [
        job_sample("j", m, 60 * n, float(v))
        for n, point in enumerate(points)
        for m, v in zip(LOAD_METRICS, point)
    ]
    return [
        row[-1]
        for row in sorted(
            collect_rows(load_regimes(make_dataframe(spark, "metric_samples", rows)))
        )
    ]


def sum_squared_errors(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def test_each_holdout_minute_has_label_and_probability(spark, tables):
    predictions = collect_rows(health.predict_lag_breach(spark, tables))
    holdout_cases = [
        case for case in sql_rows(CASES_SQL, tables) if case[1] >= health.TRAIN_UNTIL
    ]
    assert_rows([row[:3] for row in predictions], holdout_cases)
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_holdout_brier_score_is_below_half_of_baseline(spark, sample_tables):
    base_rate = np.mean(
        [
            case[2]
            for case in sql_rows(CASES_SQL, sample_tables)
            if case[1] < health.TRAIN_UNTIL
        ]
    )
    labels, probabilities = np.array(
        [
            row[2:]
            for row in collect_rows(health.predict_lag_breach(spark, sample_tables))
        ]
    ).T
    assert np.mean((probabilities - labels) ** 2) < 0.5 * np.mean(
        (base_rate - labels) ** 2
    )


def test_predictions_do_not_depend_on_future_samples(spark, sample_tables):
    samples = read_table(spark, sample_tables, "metric_samples")
    cutoff = timestamp_at(17 * 3600)
    predictions_at_cutoff = collect_rows(
        predict_lag_breach(samples.filter(col("ts") < cutoff), health.TRAIN_UNTIL)
    )
    assert predictions_at_cutoff
    assert_rows(
        predict_lag_breach(samples, health.TRAIN_UNTIL).filter(
            col("period_start") < cutoff
        ),
        predictions_at_cutoff,
    )


def test_probability_is_low_when_training_data_has_no_breaches(spark):
    samples = make_dataframe(
        spark,
        "metric_samples",
        [stream_sample("s", "read_lag_ms", 60 * n, 5.0) for n in range(12)],
    )
    assert collect_rows(predict_lag_breach(samples, timestamp_at(660))) == [
        ("s", timestamp_at(660), False, 0.1)
    ]


def test_minutes_map_to_nearest_centroid_and_regimes_are_ordered_by_load(spark, tables):
    avg_exprs = ", ".join(
        f"{aggregate_metric('avg', metric)} AS {metric}" for metric in LOAD_METRICS
    )
    sql = f"WITH {JOB_SAMPLES_CTE} SELECT job_name, period_start, {avg_exprs} FROM job_samples GROUP BY 1, 2"
    minute_rows = sql_rows(sql, tables)
    result = collect_rows(health.cluster_load_regimes(spark, tables))
    assert_rows(
        [row[:-1] for row in result],
        [minute_row for minute_row in minute_rows if None not in minute_row],
    )
    if result:
        points = np.array([row[2:6] for row in result])
        labels = np.array([row[6] for row in result])
        assert set(labels) == {0, 1, 2, 3}
        centroids = np.array([points[labels == regime].mean(0) for regime in range(4)])
        assert list(centroids[:, 0]) == sorted(centroids[:, 0])
        assert (
            np.mean(((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels)
            >= 0.95
        )


@pytest.mark.parametrize("seed", range(3))
def test_clustering_sse_is_at_most_twice_the_optimum(spark, seed):
    rng = random.Random(seed)
    points = np.array([[rng.random() for _ in LOAD_METRICS] for _ in range(7)])
    optimal_sse = min(
        sum_squared_errors(points, np.array([0, *rest]))
        for rest in itertools.product(range(4), repeat=6)
    )
    assert (
        sum_squared_errors(points, np.array(compute_regime_labels(spark, points)))
        <= 2 * optimal_sse
    )


@pytest.mark.parametrize(
    "levels", [[0], [0, 0, 1], [2, 0, 1, 1], [0] * 300 + [1, 2, 3]]
)
def test_low_cardinality_input_has_one_regime_per_distinct_point(spark, levels):
    assert compute_regime_labels(spark, [[level / 4] * 4 for level in levels]) == levels
