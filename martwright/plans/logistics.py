"""Delivery time and freight cost metrics. Timestamps stay in the source time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.geo import great_circle_km
from martwright.functions.numbers import parse_zip_prefix
from martwright.functions.times import (
    SECONDS_PER_DAY,
    month_start,
    parse_time,
    seconds_between,
)
from martwright.operators.joins import repartition_unless_skewed, skew_join
from martwright.operators.medians import exact_median
from martwright.operators.sizing import materialize_for_join, with_columns_once
from martwright.plans.models import join_buyer_columns
from martwright.plans.places import compute_zip_centroids

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_TIMESTAMP_SOURCE_COLUMNS = {
    "purchased_at": "order_purchase_timestamp",
    "delivered_at": "order_delivered_customer_date",
    "promised_at": "order_estimated_delivery_date",
}


def parse_order_timestamps(orders: DataFrame, *timestamp_columns: str) -> DataFrame:
    """Return ``order_id``, ``customer_id`` and the requested parsed timestamps: purchased_at, delivered_at or promised_at."""
    parsed = {
        name: parse_time(_TIMESTAMP_SOURCE_COLUMNS[name]) for name in timestamp_columns
    }
    return with_columns_once(orders, **parsed).select(
        "order_id", "customer_id", *timestamp_columns
    )


def _get_delivered_orders(
    orders: DataFrame, *extra_timestamp_columns: str
) -> DataFrame:
    parsed_orders = parse_order_timestamps(
        orders, "purchased_at", "delivered_at", *extra_timestamp_columns
    )
    return parsed_orders.dropna(subset=["order_id", *extra_timestamp_columns]).where(
        "delivered_at >= purchased_at"
    )


def _month_and_duration_columns() -> list[Column]:
    return [
        month_start(F.col("purchased_at")).alias("purchase_month"),
        seconds_between(F.col("purchased_at"), F.col("delivered_at")).alias("seconds"),
    ]


def compute_delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute total and late delivery counts, and mean and median days to deliver, per state and purchase month."""
    delivered = _get_delivered_orders(
        orders.where(F.col("order_status") == "delivered"), "promised_at"
    )
    is_late = F.to_date("delivered_at") > F.to_date("promised_at")
    deliveries = (
        join_buyer_columns(delivered, customers, "customer_state", source=orders)
        .distinct()
        .select(
            "customer_state",
            *_month_and_duration_columns(),
            is_late.cast("int").alias("late"),
        )
    )
    sum_columns = {"late_deliveries": F.col("late"), "total_seconds": F.col("seconds")}
    delivery_stats = exact_median(
        materialize_for_join(deliveries),
        ["customer_state", "purchase_month"],
        "seconds",
        SECONDS_PER_DAY,
        sum_columns,
    )
    return delivery_stats.select(
        "customer_state",
        "purchase_month",
        F.col("row_count").alias("deliveries"),
        "late_deliveries",
        (F.col("late_deliveries") / F.col("row_count")).alias("late_share"),
        (F.col("total_seconds") / F.col("row_count") / SECONDS_PER_DAY).alias(
            "mean_days"
        ),
        (F.col("median") / SECONDS_PER_DAY).alias("median_days"),
    )


def compute_delivery_time_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of purchase-to-delivery time in seconds, per purchase month."""
    percentiles = (50, 90, 99)
    deliveries = (
        _get_delivered_orders(orders)
        .drop("customer_id")
        .distinct()
        .select(_month_and_duration_columns())
    )
    quantiles = F.percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return deliveries.groupBy("purchase_month").agg(
        F.count("*").alias("deliveries"),
        *(
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def _locate_by_min_zip(
    df: DataFrame, key: str, zip_column: str, centroids: DataFrame
) -> DataFrame:
    """Return a ``place`` struct per key, holding its minimum zip prefix and that prefix's centroid, if any."""
    zips = df.select(key, parse_zip_prefix(zip_column).alias("zip"))
    min_zips = zips.groupBy(key).agg(F.min("zip").alias("zip")).dropna()
    geocoded = skew_join(min_zips, centroids, "zip", "left", keys_from=zips)
    return geocoded.select(key, F.struct("zip", "position").alias("place"))


def aggregate_freight_by_distance(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    band_km: int = 100,
) -> DataFrame:
    """Compute item count, mean distance and mean freight per seller-to-buyer distance band.

    The band is null if either the seller or the buyer cannot be geocoded.
    """
    centroids = materialize_for_join(compute_zip_centroids(geolocation))
    seller_locations = _locate_by_min_zip(
        sellers, "seller_id", "seller_zip_code_prefix", centroids
    )
    customer_locations = _locate_by_min_zip(
        customers, "customer_id", "customer_zip_code_prefix", centroids
    )
    destinations = (
        skew_join(
            orders.select("order_id", "customer_id"), customer_locations, "customer_id"
        )
        .groupBy("order_id")
        .agg(F.min("place")["position"].alias("destination"))
    )
    line_items = (
        repartition_unless_skewed(items, "order_id")
        .distinct()
        .select("order_id", "seller_id", "freight_value")
    )
    items_with_destination = skew_join(
        line_items, destinations, "order_id", "left", keys_from=items
    ).drop("order_id")
    routes = skew_join(
        items_with_destination,
        materialize_for_join(seller_locations),
        "seller_id",
        "left",
        keys_from=items,
    )
    distances = routes.withColumn(
        "km", great_circle_km(F.col("place.position"), F.col("destination"))
    )
    return distances.groupBy(
        (F.floor(F.col("km") / band_km) * band_km).cast("int").alias("band_km")
    ).agg(
        F.count("*").alias("item_count"),
        F.avg("km").alias("mean_km"),
        F.try_divide(
            F.sum("freight_value").cast("double"), F.count("freight_value")
        ).alias("mean_freight"),
    )
