"""Spark MLlib models trained on per-minute metrics."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from millrace.analysis.metrics import job_periods, stream_periods
from millrace.functions.clock import period_index, plus_seconds
from millrace.limits import LAG_LIMIT_MS, PERIOD_S, STEP_PAUSE_S
from millrace.session import truncate_lineage, run_concurrently

HORIZON_PERIODS = 3
LOAD_METRICS = ("cpu_all", "heap_all", "cpu_driver", "heap_driver")


def predict_lag_breach(
    samples: DataFrame, train_until: datetime, lag_limit_ms: float = LAG_LIMIT_MS
) -> DataFrame:
    """Return the predicted probability that lag exceeds the limit within the next three minutes, along with the
    actual outcome, for each stream and minute from ``train_until`` onward.

    Fits a logistic regression on the minutes whose label was known by ``train_until``. If the training set does not
    contain both classes, falls back to its Laplace-smoothed breach rate.
    """
    examples = truncate_lineage(_build_breach_examples(samples, lag_limit_ms))
    feature_names = examples.schema["features"].dataType.names
    is_label_known = plus_seconds(
        "period_start", (1 + HORIZON_PERIODS) * PERIOD_S
    ) <= lit(train_until)
    train_df = examples.filter(is_label_known).select(
        col("breach_ahead").cast("double").alias("label"), "features.*"
    )

    num_examples, num_breaches = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    probability = lit((num_breaches + 1) / (num_examples + 2))
    if 0 < num_breaches < num_examples:
        vectors = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(train_df)
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-4
        ).fit(vectors)
        terms = (
            col("features")[name] * float(weight)
            for name, weight in zip(feature_names, model.coefficients)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    test_df = examples.filter(col("period_start") >= lit(train_until))
    return test_df.select(
        "stream_name", "period_start", "breach_ahead", probability.alias("probability")
    )


def load_regimes(
    samples: DataFrame, num_regimes: int = 4, num_seeds: int = 3
) -> DataFrame:
    """Cluster all jobs' per-minute CPU and heap usage into ``num_regimes`` regimes, numbered by increasing CPU usage.

    k-means can converge to a poor local optimum, so the lowest-cost model from ``num_seeds`` seeded runs is used.
    """
    usage = truncate_lineage(
        job_periods(samples, **dict.fromkeys(LOAD_METRICS, "avg")).dropna()
    )
    num_clusters = usage.select(*LOAD_METRICS).distinct().limit(num_regimes).count()
    if num_clusters < 2:
        return usage.withColumn("regime", lit(0))
    vectors = VectorAssembler(
        inputCols=list(LOAD_METRICS), outputCol="features"
    ).transform(usage)
    estimators = [
        KMeans(k=num_clusters, initSteps=num_clusters, seed=seed, maxIter=100)
        for seed in range(num_seeds)
    ]
    models = run_concurrently(
        samples.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        vectors
    )

    centroids = (
        clustered.groupBy("prediction").agg(avg("cpu_all").alias("cpu_all")).collect()
    )
    clusters_by_cpu = [
        row.prediction
        for row in sorted(centroids, key=lambda row: (row.cpu_all, row.prediction))
    ]
    regime = array_position(lit(clusters_by_cpu), col("prediction")) - 1
    return clustered.select(*usage.columns, regime.cast("int").alias("regime"))


def _build_breach_examples(samples: DataFrame, lag_limit_ms: float) -> DataFrame:
    """Build a labeled example for each minute with a lag sample. To avoid leakage, ``features`` uses no later data."""

    def minute_window(start: int, end: int) -> WindowSpec:
        return (
            Window.partitionBy("stream_name").orderBy("minute").rangeBetween(start, end)
        )

    def to_indicator(condition: Column) -> Column:
        return when(condition, 1.0).otherwise(0.0)

    pause_periods = STEP_PAUSE_S // PERIOD_S
    periods = stream_periods(
        samples, read_lag_ms="max", incoming_records="sum", read_records="sum"
    ).withColumns(
        {
            "minute": period_index("period_start", PERIOD_S),
            "lag": col("read_lag_ms") / lag_limit_ms,
        }
    )
    incoming, read = (
        greatest(name, lit(0.0)) for name in ("incoming_records", "read_records")
    )
    windowed = periods.withColumns(
        {
            "breach_ahead": count_if(col("read_lag_ms") > lag_limit_ms).over(
                minute_window(1, HORIZON_PERIODS)
            )
            > 0,
            "lag_before": F.max("lag").over(minute_window(-1, -1)),
            "recent_peak": F.max("lag").over(
                minute_window(-pause_periods - HORIZON_PERIODS, 0)
            ),
            "last_fed": F.max(when(incoming > 0, col("minute"))).over(
                minute_window(Window.unboundedPreceding, 0)
            ),
        }
    )

    log_lag, log_prev_lag, log_peak_lag = (
        log1p(greatest(name, lit(0.0))) for name in ("lag", "lag_before", "recent_peak")
    )
    has_input = to_indicator(incoming > 0)
    recent_breach = to_indicator(col("recent_peak") > 1)
    # Producers pause for a fixed time between steps, and a job that lagged in one step will lag at the next, higher rate.
    step_due = to_indicator(
        (col("minute") - col("last_fed")).between(
            pause_periods - HORIZON_PERIODS, pause_periods
        )
    )
    features = {
        "level": log_lag,
        "rise": when(isnotnull("lag_before"), log_lag - log_prev_lag).otherwise(0.0),
        "behind": to_indicator(col("lag") > 1),
        "unread_share": coalesce(
            try_divide(incoming - read, incoming + read), lit(0.0)
        ),
        "peak": log_peak_lag,
        "was_behind": recent_breach,
        "fed": has_input,
        "fed_while_lagging": has_input * log_lag,
        "fed_after_breach": has_input * recent_breach,
        "step_due": step_due,
        "step_due_after_breach": step_due * recent_breach,
    }
    feature_struct = struct(
        *(feature.alias(name) for name, feature in features.items())
    ).alias("features")
    return windowed.filter(isnotnull("lag")).select(
        "stream_name", "period_start", "breach_ahead", feature_struct
    )
