"""Weather marts: aggregates of validated readings, and orders enriched with the weather at purchase time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import (
    SECONDS_PER_HOUR,
    from_unix_seconds,
    parse_time,
    seconds_between,
    time_slot,
)
from martwright.operators.picking import most_frequent
from martwright.operators.timelines import as_of_join
from martwright.plans.models import int_orders_clean, join_buyer_columns
from martwright.plans.weather_loads import FETCH_ORDER, deduplicate_readings
from martwright.plans.weather_replies import MAX_EPOCH_SECONDS


def hour_start() -> Column:
    """Truncate ``observed_at`` to the start of its UTC hour."""
    return from_unix_seconds(
        time_slot(F.col("observed_at"), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    ).alias("hour_start")


def summarize_hourly(history: DataFrame) -> DataFrame:
    """Aggregate temperature and humidity per city and UTC hour. Expects deduplicated readings."""
    return history.groupBy("city_id", hour_start()).agg(
        F.count("*").alias("reading_count"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        F.avg("humidity").alias("mean_humidity"),
    )


def summarize_daily(readings: DataFrame) -> DataFrame:
    """Aggregate temperature, humidity and the most frequent description per city and local date.

    Readings are exploded by description, so measurements are summed from the first row only to avoid double counting.
    """
    offset = F.col("utc_offset_seconds")
    valid_offset = F.when(offset.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), offset)
    exploded = deduplicate_readings(readings.drop("requested_city", "city")).select(
        "city_id",
        F.to_date(F.timestamp_add("SECOND", valid_offset, "observed_at")).alias(
            "local_date"
        ),
        "temperature",
        F.col("humidity").cast("double"),
        F.posexplode_outer("descriptions").alias("position", "description"),
    )
    is_first = F.coalesce("position", F.lit(0)) == 0
    per_description = exploded.groupBy("city_id", "local_date", "description").agg(
        F.sum(F.when(F.isnotnull("description"), 1)).alias("mentions"),
        F.count_if(is_first).alias("readings"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
        F.sum(F.when(is_first, F.col("temperature"))).alias("temperature"),
        F.sum(F.when(is_first, F.col("humidity"))).alias("humidity"),
    )
    return per_description.groupBy("city_id", "local_date").agg(
        F.sum("readings").alias("reading_count"),
        F.min("lowest").alias("min_temperature"),
        F.max("highest").alias("max_temperature"),
        (F.sum("temperature") / F.sum("readings")).alias("mean_temperature"),
        (F.sum("humidity") / F.sum("readings")).alias("mean_humidity"),
        most_frequent(F.col("mentions"), "description")["description"].alias(
            "top_description"
        ),
    )


def join_orders_with_weather(
    orders: DataFrame, customers: DataFrame, readings: DataFrame
) -> DataFrame:
    """As-of join each cleaned order to the latest reading for the buyer's city at purchase time. All times are UTC."""
    purchases = int_orders_clean(orders).select(
        "order_id",
        "customer_id",
        parse_time("order_purchase_timestamp").alias("purchased_at"),
    )
    events = join_buyer_columns(
        purchases.dropna(), customers, "customer_city", source=orders
    )
    events = events.where("customer_city IS NOT NULL").distinct()
    weather = readings.select(
        F.col("requested_city").alias("customer_city"),
        "observed_at",
        *FETCH_ORDER,
        "temperature",
        "humidity"
    )
    return as_of_join(
        events, weather, "customer_city", "purchased_at", "observed_at"
    ).select(
        "order_id",
        "customer_city",
        "purchased_at",
        "response_id",
        "temperature",
        "humidity",
        seconds_between(F.col("observed_at"), F.col("purchased_at")).alias(
            "reading_age_seconds"
        ),
    )
