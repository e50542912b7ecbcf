"""Training, persistence and evaluation of binary classifiers."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log1p,
    try_divide,
)

from quadmart.operators.ordered import with_running_aggregates, total
from quadmart.runtime.scratch import Scratch
from quadmart.sources.store import Store


def fit_and_score(
    store: Store, name: str, examples: DataFrame, key: str, features: Sequence[Column]
) -> DataFrame:
    """Train a logistic regression on the ``examples`` marked ``is_history`` and score the rest.

    The label is ``outcome``, and null features are imputed with 0. The model is saved in ``store``
    and reloaded for scoring. Returns ``key``, ``outcome`` and ``probability``, which are also
    written to ``<name>_scores``. Evaluation metrics are written to ``<name>_quality``.
    """
    values = array(
        *[coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    )
    model_path = f"{store.uri}/{name}/{uuid4().hex}"
    with Scratch(store.spark) as scratch:
        df = scratch.keep(
            examples.select(key, "outcome", "is_history", values.alias("features"))
        )
        train_df = df.filter("is_history").select(
            col("outcome").cast("double"), "features"
        )
        _fit_logistic_regression(train_df, len(features)).save(model_path)

        test_df = df.filter("NOT is_history").withColumn(
            "features", array_to_vector("features")
        )
        probability = vector_to_array("probability")[1].alias("probability")
        predictions = LogisticRegressionModel.load(model_path).transform(test_df)
        scores = store.stage(
            f"{name}_scores", predictions.select(key, "outcome", probability)
        )
    store.commit(
        replace={
            f"{name}_scores": scores,
            f"{name}_quality": quality(scores.read(store.spark)),
        },
        notes={name: model_path},
    )
    return store.read(f"{name}_scores")


def quality(scores: DataFrame) -> DataFrame:
    """Return one row of metrics evaluating ``probability`` against non-null ``outcome`` labels.

    The area under the ROC curve is exact, with ties counting half. It is null unless both classes
    are present.
    """
    outcome = col("outcome")
    probability = col("probability")
    positives = col("positives")
    negatives = col("negatives")
    score_stats = (
        scores.filter(outcome.isNotNull())
        .groupBy(probability)
        .agg(
            count_if(outcome).alias("positives"),
            count_if(~outcome).alias("negatives"),
            F.sum(probability).alias("expected"),
            F.sum((probability - outcome.cast("int")) ** 2).alias("squared_error"),
        )
    )
    ranked = with_running_aggregates(
        score_stats, ["probability"], sample_from=scores, up_to=total("negatives")
    )
    negatives_below = col("up_to") - negatives / 2
    row_count = F.sum(positives + negatives)
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return ranked.agg(
        coalesce(row_count, lit(0)).alias("row_count"),
        try_divide(F.sum(positives), row_count).alias("positive_share"),
        try_divide(F.sum("expected"), row_count).alias("mean_probability"),
        try_divide(F.sum("squared_error"), row_count).alias("brier_score"),
        try_divide(F.sum(positives * negatives_below), pair_count).alias(
            "area_under_roc"
        ),
    )


def log_size(amount: Column | str) -> Column:
    """Apply ``log1p`` to a count, price or duration, treating null and negative values as 0."""
    return log1p(greatest(amount, lit(0)))


def _fit_logistic_regression(
    train_df: DataFrame, num_features: int
) -> LogisticRegressionModel:
    """Fit with an extra all-zero row per class (Laplace smoothing) to handle single-class data."""
    smoothing_df = train_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"), array_repeat(lit(0.0), num_features)
    )
    examples = train_df.union(smoothing_df).withColumn(
        "features", array_to_vector("features")
    )
    estimator = LogisticRegression(
        labelCol="outcome", regParam=0.001, maxIter=50, tol=1e-4
    )
    return estimator.fit(examples)
