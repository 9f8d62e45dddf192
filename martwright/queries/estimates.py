"""Machine learning queries. Models with a cutoff date hold out the most recent data for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.learning import orders, passengers, recommendations, reviews, zones
from martwright.queries.inputs import read_model_sources
from martwright.sources.tables import read_table, read_tables

HELD_OUT_FROM = date(2019, 7, 1)
FORECAST_FROM = date(2019, 10, 1)


def passenger_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each passenger's survival probability.

    The model is trained on title, sex and age, and also scores unlabeled passengers.
    """
    return passengers.survival_chances(read_table(spark, data_dir, "passengers"))


def passenger_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each passenger's age and impute missing ages with the prediction.

    Title is a strong predictor of age, so this is more accurate than imputing the global mean.
    """
    return passengers.estimated_ages(read_table(spark, data_dir, "passengers"))


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's delivery time in days.

    Only features available at purchase time are used, so the estimate could be shown to the buyer.
    """
    return orders.predict_delivery_days(
        *read_model_sources(spark, data_dir), HELD_OUT_FROM
    )


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily order volume per state, alongside the actuals.

    The comparison shows how reliable the forecast would be for capacity planning.
    """
    return orders.forecast_order_volume(
        *read_model_sources(spark, data_dir), FORECAST_FROM
    )


def review_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each review message is negative.

    Labels come from the review scores, but the model also detects complaints where the score is neutral or missing.
    """
    return reviews.predict_negative_sentiment(
        read_table(spark, data_dir, "shop_order_reviews"), HELD_OUT_FROM
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review message its dominant topic.

    Topic modeling is unsupervised and surfaces recurring themes in buyer feedback.
    """
    return reviews.assign_topics(read_table(spark, data_dir, "shop_order_reviews"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each known buyer.

    Candidates are popular products in the categories that the buyer has purchased from.
    """
    items, products = read_tables(spark, data_dir, "shop_order_items", "shop_products")
    purchases = recommendations.get_past_purchases(
        *read_model_sources(spark, data_dir), items, before=HELD_OUT_FROM
    )
    return recommendations.recommend(purchases, products)


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the geolocation points into eight delivery zones.

    Unlike states and cities, the zones do not depend on how an address was spelled.
    """
    return zones.cluster_delivery_zones(read_table(spark, data_dir, "shop_geolocation"))
