"""Model evaluation metrics and cross-fitting for out-of-fold predictions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmart.functions.measures import safe_ratio
from wattmart.scratch import materialize
from wattmart.session import run_concurrently

NUM_FOLDS = 5

# Probabilities are ranked within this many equal-width bins to avoid a global sort in a single task.
_NUM_SCORE_BINS = 10_000


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions and its evaluation metrics on held-out rows."""

    predictions: DataFrame
    scores: dict[str, float | None]


def cross_fit(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    group: Column,
    estimator_factory: Callable[[], Estimator],
) -> DataFrame:
    """Add ``margin``, the out-of-fold output of a linear model trained without the row's ``group``.

    Groups are hashed into folds. Each fold is scored by a model fitted on the labelled rows of the
    other folds; if there are none, its margin is null.
    """
    fold_id = F.pmod(F.xxhash64(group), F.lit(NUM_FOLDS))
    feature_array = F.array(*(feature.cast("double") for feature in features.values()))
    dataset = materialize(
        df.withColumns(
            {"_fold": fold_id, "_values": feature_array, "label": label.cast("double")}
        )
    )
    labelled = dataset.dropna(subset=["label"])
    labelled_folds = {fold for (fold,) in labelled.select("_fold").distinct().collect()}

    def fit_fold_margin(holdout_fold: int) -> Column:
        if not labelled_folds - {holdout_fold}:
            return F.lit(None).cast("double")
        train_df = labelled.filter(F.col("_fold") != holdout_fold).select(
            "label", array_to_vector("_values").alias("features")
        )
        model = estimator_factory().fit(train_df)
        terms = (
            F.col("_values")[i] * float(weight)
            for i, weight in enumerate(model.coefficients.toArray())
        )
        return sum(terms, F.lit(model.intercept))

    margins = run_concurrently(
        df.sparkSession, [partial(fit_fold_margin, fold) for fold in range(NUM_FOLDS)]
    )
    out_of_fold_margin = F.coalesce(
        *(F.when(F.col("_fold") == fold, margin) for fold, margin in enumerate(margins))
    )
    return dataset.select(*df.columns, out_of_fold_margin.alias("margin"))


def median_relative_errors(
    df: DataFrame, actual_col: str, predictions: Mapping[str, Column]
) -> dict[str, float | None]:
    """Return the approximate median of ``|prediction - actual| / actual`` per named prediction (0.01% rank error)."""
    errors = {
        name: safe_ratio(F.abs(prediction - F.col(actual_col)), F.col(actual_col))
        for name, prediction in predictions.items()
    }
    return (
        df.agg(
            *(
                F.percentile_approx(error, 0.5).alias(name)
                for name, error in errors.items()
            )
        )
        .first()
        .asDict()
    )


def area_under_roc(df: DataFrame, label_col: str, probability_col: str) -> float | None:
    """Compute ROC AUC, counting ties as half. Return None unless both classes are present."""
    score_counts = df.groupBy(F.col(probability_col).alias("score")).agg(
        F.count_if(label_col).alias("trues"),
        F.count_if(~F.col(label_col)).alias("falses"),
    )
    binned = score_counts.withColumn("band", F.floor(F.col("score") * _NUM_SCORE_BINS))
    negatives_below = (
        F.sum("falses").over(Window.partitionBy("band").orderBy("score"))
        - F.col("falses") / 2
    )
    bin_totals = (
        binned.withColumn("wins", F.col("trues") * negatives_below)
        .groupBy("band")
        .sum("trues", "falses", "wins")
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives, bin_concordant_pairs in sorted(
        bin_totals.collect()
    ):
        concordant_pairs += bin_positives * negatives + bin_concordant_pairs
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
