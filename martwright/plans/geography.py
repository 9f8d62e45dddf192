"""Non-additive geography aggregates, which cannot be derived by summing rows of the geography fact.

Unless noted otherwise, functions take ``purchases``: confirmed orders joined to their customers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.times import month_start
from martwright.operators.distinct_counts import (
    counts_by_first_appearance,
    rollup_distinct,
)
from martwright.plans import models
from martwright.plans.models import (
    GEOGRAPHY_COUNTS,
    GEOGRAPHY_GROUP_COLUMNS,
    purchase_year,
)

# A HyperLogLog sketch of 2^13 registers takes 8 KB at most and has a standard error of 1.2%.
SKETCH_LG_CONFIG_K = 13

_ROLLUP_COLUMNS = ("order_purchase_year", "customer_state", "customer_city")
_ROLLUP_LEVEL_NAMES = ("total", "year", "state", "city")


def rollup(purchases: DataFrame) -> DataFrame:
    """Compute exact distinct order and buyer counts at the city, state, year and total levels, across all statuses."""
    counts = rollup_distinct(
        purchases.select("*", purchase_year()), _ROLLUP_COLUMNS, GEOGRAPHY_COUNTS
    )
    level = F.get(F.array(*map(F.lit, _ROLLUP_LEVEL_NAMES)), "depth")
    return counts.select(level.alias("level"), *_ROLLUP_COLUMNS, *GEOGRAPHY_COUNTS)


def top_cities(purchases: DataFrame, per_state: int = 3) -> DataFrame:
    """Return the top cities by buyer count per year and state, with their share of the state's distinct buyers."""
    buyers = purchases.select(purchase_year(), *models.BUYER_COLUMNS).dropna()
    buyer_count = F.col("people")
    first_seen_in_state = F.when(F.col("new_from") < len(_ROLLUP_COLUMNS), buyer_count)
    city_counts = (
        counts_by_first_appearance(
            buyers, _ROLLUP_COLUMNS, {"people": "customer_unique_id"}
        )
        .groupBy(*_ROLLUP_COLUMNS)
        .agg(
            F.sum(buyer_count).alias("people"),
            F.sum(first_seen_in_state).alias("new_to_state"),
        )
    )
    state_window = Window.partitionBy("order_purchase_year", "customer_state")
    return city_counts.select(
        "order_purchase_year",
        "customer_state",
        F.row_number()
        .over(state_window.orderBy(buyer_count.desc(), "customer_city"))
        .alias("city_rank"),
        "customer_city",
        buyer_count.alias("cnt_distinct_customer"),
        (buyer_count / F.sum("new_to_state").over(state_window)).alias(
            "customer_share"
        ),
    ).where(F.col("city_rank") <= per_state)


def _hll_sketch(column_name: str) -> Column:
    """Aggregate a column's non-null values into an HLL sketch, hashing them because sketches ignore empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column_name), F.xxhash64(column_name)), SKETCH_LG_CONFIG_K
    )


def build_approximate_fact(purchases: DataFrame) -> DataFrame:
    """Build the geography fact with approximate counts, shuffling one sketch per group and task instead of every id."""
    return (
        purchases.select("*", purchase_year())
        .groupBy(*GEOGRAPHY_GROUP_COLUMNS)
        .agg(
            F.hll_sketch_estimate(_hll_sketch("order_id")).alias("approx_orders"),
            F.hll_sketch_estimate(_hll_sketch("customer_unique_id")).alias(
                "approx_customers"
            ),
        )
    )


def build_monthly_reach_sketches(purchases: DataFrame) -> DataFrame:
    """Build one ``buyers`` HLL sketch per state and purchase month, to be stored and merged later."""
    valid_purchases = purchases.dropna(
        subset=["order_purchase_date", "customer_state", "customer_unique_id"]
    )
    month = month_start(F.col("order_purchase_date")).alias("purchase_month")
    return valid_purchases.groupBy("customer_state", month).agg(
        _hll_sketch("customer_unique_id").alias("buyers")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per state and year, per state and in total. Duplicate sketches do not affect the result."""
    level = F.when(F.grouping("customer_state") == 1, "total").when(
        F.grouping("order_purchase_year") == 1, "state"
    )
    approx_buyers = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return (
        sketches.select("*", purchase_year("purchase_month"))
        .rollup("customer_state", "order_purchase_year")
        .agg(
            level.otherwise("state_year").alias("level"),
            approx_buyers.alias("approx_customers"),
        )
        .select("level", "customer_state", "order_purchase_year", "approx_customers")
    )


def reconcile_facts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile order counts between the orders and geography facts per year and status, using the two sources.

    The geography fact drops orders with no matching customer, and counts an order once per distinct customer location.
    """
    confirmed_orders = models.int_orders_clean(models.stg_orders(orders)).select(
        purchase_year("order_purchase_timestamp"),
        "order_status",
        "order_id",
        "customer_id",
    )
    location_columns = ("customer_state", "customer_city", F.lit(1).alias("place"))
    joined = models.join_buyer_columns(
        confirmed_orders, customers, *location_columns, source=orders, how="left"
    )
    group_columns = ["order_purchase_year", "order_status"]
    per_order = (
        joined.distinct()
        .groupBy(*group_columns, "order_id")
        .agg(F.count("place").alias("places"))
    )
    location_count = F.when(F.isnotnull("order_id"), F.col("places"))
    return per_order.groupBy(group_columns).agg(
        F.count(location_count).alias("fact_order_count"),
        F.sum(F.coalesce(location_count, F.lit(0))).alias("geography_order_count"),
        F.count_if(location_count == 0).alias("unmatched_orders"),
        F.sum(F.greatest(location_count - 1, F.lit(0))).alias("extra_counts"),
    )
