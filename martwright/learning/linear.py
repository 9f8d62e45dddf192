"""Linear models using feature hashing, which needs no vocabulary and handles null or unseen categories.

Each function trains on the rows whose ``split`` is ``train`` and predicts for all rows.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.scratch import Scratch
from martwright.session import cached

TRAIN = "train"
TEST = "test"

_HASHED_FEATURES = 1024
_MAX_ITERATIONS = 25


def assign_split(
    label: Column, is_held_out: Column, unlabelled: str = "unlabelled"
) -> Column:
    return (
        F.when(label.isNull(), unlabelled)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
        .alias("split")
    )


def _hash_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=_HASHED_FEATURES
    ).transform(df)


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == TRAIN)


def predict_with_ridge(
    df: DataFrame, feature_cols: Sequence[str], target: str, output_col: str
) -> DataFrame:
    """Add a ridge regression prediction of ``target``, clipped to the training range, or 0 with no training rows.

    Rows with identical features are first aggregated into one weighted row, which preserves the least-squares fit.
    """
    range_aggs = [F.min(target).alias("low"), F.max(target).alias("high")]
    label_aggs = [F.avg(target).alias("label"), F.count("*").alias("weight")]
    weighted_df = (
        _filter_training_rows(df).groupBy(*feature_cols).agg(*label_aggs, *range_aggs)
    )
    with cached(weighted_df):
        row_count, min_target, max_target, label_range, mean_label = weighted_df.agg(
            F.sum("weight"),
            F.min("low"),
            F.max("high"),
            F.max("label") - F.min("label"),
            F.avg("label"),
        ).first()
        if not label_range:
            return df.withColumn(output_col, F.lit(mean_label or 0.0))
        estimator = LinearRegression(
            weightCol="weight", regParam=1 / row_count + 1e-4, solver="normal"
        )
        model = estimator.fit(_hash_features(weighted_df, feature_cols))
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(min_target)), F.lit(max_target)
    )
    return model.transform(_hash_features(df, feature_cols)).select(
        *df.columns, clipped_prediction.alias(output_col)
    )


def predict_probability_from_vectors(
    train_df: DataFrame, df: DataFrame, prior_rows: float
) -> DataFrame:
    """Add the ``probability`` of label 1, using logistic regression fitted on ``features``, ``label`` and ``weight``.

    The L2 penalty is ``prior_rows`` divided by the total training weight, so regularization weakens as the data grows.
    If either class is missing from the training data, all rows get the same Laplace-smoothed positive rate.
    """
    with cached(train_df.select("features", "label", "weight")) as examples_df:
        totals = examples_df.agg(F.sum("weight"), F.expr("sum(weight * label)")).first()
        total_weight, positive_weight = (total or 0 for total in totals)
        if positive_weight in (0, total_weight):
            return df.withColumn(
                "probability", F.lit((positive_weight + 1) / (total_weight + 2))
            )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=prior_rows / total_weight,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        model = estimator.fit(examples_df)
    # Save and reload to drop the training summary, which references the session and can break task serialization.
    with Scratch(df.sparkSession) as scratch_space:
        model.save(model_path := scratch_space.new_folder())
        model = LogisticRegressionModel.load(model_path)
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def predict_probability(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the ``probability`` that ``label`` is 1. Identical training rows are pre-aggregated to speed up iterations."""
    weighted_df = (
        _filter_training_rows(df)
        .groupBy(*feature_cols, "label")
        .agg(F.count("*").alias("weight"))
    )
    return predict_probability_from_vectors(
        _hash_features(weighted_df, feature_cols),
        _hash_features(df, feature_cols),
        prior_rows=1,
    ).drop("features")
