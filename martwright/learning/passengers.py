"""Predict passenger age and survival probability. Ids divisible by 5 are held out for evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import plain_double
from martwright.learning.linear import (
    predict_probability,
    predict_with_ridge,
    assign_split,
)
from martwright.plans.passengers import known_sex, survival_code

_AGE_STEP = 5


def _is_held_out() -> Column:
    return F.col("passenger_id") % 5 == 0


def _title_and_sex_features() -> dict[str, Column]:
    """Build features for title (parsed from ``Family, Title. Given``), sex and their interaction."""
    title = F.lower(F.regexp_extract("name", r",\s*+(\p{L}++)\.", 1))
    sex = known_sex(F.col("sex"))
    return {"title": title, "sex": sex, "title_and_sex": F.concat_ws("/", title, sex)}


def survival_chances(passengers: DataFrame, max_age: int = 100) -> DataFrame:
    """Predict survival ``probability`` from title, sex and age, returned with each passenger's ``label`` and ``split``.

    Ages above ``max_age`` are assumed to be data entry errors and treated as missing.
    """
    label = survival_code(F.col("survived"))
    age = plain_double(F.col("age"))
    age_bucket = F.when(age.between(0, max_age), F.floor(age / _AGE_STEP))
    features = {
        **_title_and_sex_features(),
        "age_share": F.coalesce(age_bucket * _AGE_STEP / max_age, F.lit(0.0)),
        "age_is_known": age_bucket.isNotNull(),
        "sex_and_age": F.concat_ws("/", known_sex(F.col("sex")), age_bucket),
    }
    features_df = passengers.withColumns(features).select(
        "passenger_id",
        assign_split(label, _is_held_out()),
        label.alias("label"),
        *features
    )
    return predict_probability(features_df, list(features)).drop(*features)


def estimated_ages(passengers: DataFrame) -> DataFrame:
    """Estimate ``predicted_age`` from title and sex, and use it to impute missing ages in ``filled_age``."""
    age = plain_double(F.col("age"))
    features = _title_and_sex_features()
    features_df = passengers.withColumns(features).select(
        "passenger_id",
        assign_split(age, _is_held_out(), unlabelled="missing"),
        age.alias("known_age"),
        *features
    )
    predictions_df = predict_with_ridge(
        features_df, list(features), "known_age", "predicted_age"
    ).drop(*features)
    return predictions_df.withColumn(
        "filled_age", F.coalesce("known_age", "predicted_age")
    )
