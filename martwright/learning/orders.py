"""Predict delivery times and forecast order volume. Source timestamps are used without time zone conversion."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright import scratch
from martwright.functions.numbers import parse_zip_prefix
from martwright.functions.times import SECONDS_PER_DAY, seconds_between
from martwright.learning.linear import predict_with_ridge, assign_split
from martwright.operators.joins import skew_join
from martwright.plans.logistics import parse_order_timestamps
from martwright.plans.models import join_buyer_columns

_TREND_REFITS = 30
_ZIPS_PER_REGION = 1_000


def _prepare_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate orders by id, taking the earliest timestamps and the minimum customer state and region.

    Orders with no id or purchase timestamp are dropped.
    """
    region = F.floor(parse_zip_prefix("customer_zip_code_prefix") / _ZIPS_PER_REGION)
    addresses_df = customers.groupBy("customer_id").agg(
        F.min("customer_state").alias("state"), F.min(region).alias("region")
    )
    parsed_df = parse_order_timestamps(
        orders.where(F.isnotnull("order_id")),
        "purchased_at",
        "delivered_at",
        "promised_at",
    )
    joined_df = skew_join(
        parsed_df, addresses_df, "customer_id", "left", keys_from=orders
    ).drop("customer_id")
    min_aggs = [
        F.min(name).alias(name) for name in joined_df.columns if name != "order_id"
    ]
    return (
        joined_df.groupBy("order_id").agg(*min_aggs).where(F.isnotnull("purchased_at"))
    )


def predict_delivery_days(
    orders: DataFrame,
    customers: DataFrame,
    test_start_date: date,
    max_promised_days: int = 180,
) -> DataFrame:
    """Return each order's ``predicted_days`` to delivery, training on orders purchased before ``test_start_date``.

    Only features known at purchase time are used: promised days, weekday, and the customer's state and zip region. The
    target is log-transformed so that a few very late deliveries do not inflate predictions for typical orders.
    Promised days above ``max_promised_days`` are assumed to be data entry errors and treated as missing.
    """
    purchased_at = F.col("purchased_at")
    elapsed_days = (
        seconds_between(purchased_at, F.col("delivered_at")) / SECONDS_PER_DAY
    )
    actual_days = F.when(elapsed_days >= 0, elapsed_days)
    promised_days = F.datediff("promised_at", purchased_at)
    promised_days = F.when(promised_days.between(0, max_promised_days), promised_days)
    features = {
        "state": F.col("state"),
        "region": F.col("region").cast("string"),
        "weekday": F.dayofweek(purchased_at).cast("string"),
        "log_promised_days": F.coalesce(F.log1p(promised_days), F.lit(0.0)),
        "has_promise": promised_days.isNotNull(),
    }
    features_df = scratch.save(
        _prepare_orders(orders, customers).select(
            "order_id",
            assign_split(
                actual_days, F.to_date(purchased_at) >= F.lit(test_start_date)
            ),
            actual_days.alias("actual_days"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    log_target_df = features_df.withColumn("log_days", F.log1p("actual_days"))
    predictions_df = predict_with_ridge(
        log_target_df, list(features), "log_days", "estimate"
    )
    return predictions_df.select(
        "order_id", "split", "actual_days", F.expm1("estimate").alias("predicted_days")
    )


def _recency_weight(days_ago, half_weight_days: float):
    """Compute the recency weight for numbers or Columns. Power-law decay keeps every weight above 0."""
    return (1 + days_ago * ((2**0.25 - 1) / half_weight_days)) ** -4


def _forecast_daily_totals(
    daily_totals: np.ndarray, daily_weights: np.ndarray, horizon_days: int
) -> np.ndarray:
    """Forecast daily totals from whole weeks of weighted history, as a linear trend times each weekday's share.

    The trend is fitted by least absolute deviations, so it is robust to outliers such as a single promotion week. Weeks
    with no orders are treated as gaps in the source (e.g. after a mistyped year) and excluded from the fit. The trend
    is floored at 10% of the weighted mean, because a decline does not imply that orders will stop entirely.
    """
    totals_by_week = daily_totals.reshape(-1, 7)
    weekly_weights = daily_weights.reshape(-1, 7).sum(axis=1) * totals_by_week.any(
        axis=1
    )
    weekly_totals = totals_by_week.sum(axis=1)
    week_offsets = np.arange(-len(totals_by_week), 0)
    day_offsets = np.arange(horizon_days)
    mean = np.average(weekly_totals, weights=weekly_weights)
    trend = np.array([0, mean])
    for _ in range(_TREND_REFITS if np.count_nonzero(weekly_weights) > 1 else 0):
        abs_residuals = (
            np.abs(weekly_totals - np.polyval(trend, week_offsets)) + mean / 100
        )
        trend = np.polyfit(
            week_offsets, weekly_totals, 1, w=np.sqrt(weekly_weights / abs_residuals)
        )
    return (
        np.maximum(np.polyval(trend, day_offsets // 7), mean / 10)
        * (weekly_weights @ totals_by_week / (weekly_weights @ weekly_totals))[
            day_offsets % 7
        ]
    )


def forecast_order_volume(
    orders: DataFrame,
    customers: DataFrame,
    start_date: date,
    horizon_days: int = 28,
    half_weight_days: float = 120,
) -> DataFrame:
    """Return daily ``predicted_orders`` and ``actual_orders`` per state for ``horizon_days`` from ``start_date``.

    Daily counts for a single state are noisy, so trend and weekly seasonality are fitted on totals across all states
    (one value per day of history), and the forecast is allocated by each state's share of orders. The full history is
    weighted by recency, with the weight falling to one half at ``half_weight_days``.
    """
    day, volume = F.col("day"), F.col("volume")
    order_days_df = parse_order_timestamps(orders, "purchased_at").select(
        "order_id",
        "customer_id",
        F.datediff("purchased_at", F.lit(start_date)).alias("day"),
    )
    customers_with_state_df = customers.dropna(subset=["customer_state"])
    daily_df = scratch.save(
        join_buyer_columns(
            order_days_df.dropna().where(day < horizon_days),
            customers_with_state_df,
            "customer_state",
            source=orders,
        )
        .groupBy("customer_state", day)
        .agg(F.count_distinct("order_id").alias("volume"))
    )
    history_df = daily_df.where(day < 0)
    forecast_rates = np.zeros(horizon_days)
    if volume_by_day := dict(history_df.groupBy(day).agg(F.sum(volume)).collect()):
        daily_totals = np.zeros(-7 * (min(volume_by_day) // 7))
        daily_totals[list(volume_by_day)] = list(volume_by_day.values())
        daily_weights = _recency_weight(
            np.arange(len(daily_totals), 0, -1), half_weight_days
        )
        forecast_rates = _forecast_daily_totals(
            daily_totals, daily_weights, horizon_days
        ) / (daily_weights @ daily_totals)

    return (
        history_df.groupBy("customer_state")
        .agg(
            F.sum(volume * _recency_weight(-day, half_weight_days)).alias("past_orders")
        )
        .select("*", F.posexplode(F.lit(forecast_rates.tolist())).alias("day", "rate"))
        .join(daily_df, ["customer_state", "day"], "left")
        .select(
            "customer_state",
            F.date_add(F.lit(start_date), day).alias("forecast_date"),
            F.coalesce(volume, F.lit(0)).alias("actual_orders"),
            (F.col("past_orders") * F.col("rate")).alias("predicted_orders"),
        )
    )
