"""Order item marts. The sources contain duplicate keys, so each lookup is reduced to one row per join key first."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright import scratch
from martwright.functions.times import month_start
from martwright.operators.joins import repartition_unless_skewed, skew_join
from martwright.operators.picking import nulls_last
from martwright.plans.models import int_orders_clean, stg_orders, join_buyer_columns
from martwright.plans.products import CATEGORY, get_product_categories
from martwright.session import cached

MONEY_TYPE = "decimal(22,2)"


def _sum_money(column_name: str) -> Column:
    return F.coalesce(F.sum(column_name), F.lit(0)).cast(MONEY_TYPE)


def _drop_null_order_ids(df: DataFrame) -> DataFrame:
    return df.where(F.isnotnull("order_id"))


def fact_order_items(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the fact table of distinct items from confirmed orders, with order and customer attributes.

    If an order has multiple versions or customer rows, keep the earliest purchase, breaking ties by smallest values.
    """
    customer_columns = ("customer_unique_id", "customer_state", "customer_city")
    confirmed_orders = int_orders_clean(stg_orders(orders)).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_status"
    )
    order_details = (
        join_buyer_columns(
            confirmed_orders, customers, *customer_columns, source=orders
        )
        .groupBy("order_id")
        .agg(
            F.min(
                F.struct(
                    *nulls_last(
                        "order_purchase_timestamp", "order_status", *customer_columns
                    )
                )
            ).alias("chosen")
        )
        .select(
            "order_id",
            "chosen.order_status",
            F.to_date("chosen.order_purchase_timestamp").alias("order_purchase_date"),
            *(f"chosen.{name}" for name in customer_columns),
        )
    )
    item_columns = ("product_id", "seller_id", "price", "freight_value")
    items = _drop_null_order_ids(items)
    enriched_items = skew_join(
        repartition_unless_skewed(items, "order_id").distinct(),
        order_details,
        "order_id",
        keys_from=items,
    )
    return enriched_items.select(
        "order_id",
        "order_item_id",
        "order_status",
        "order_purchase_date",
        *customer_columns,
        *item_columns,
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare the billed and paid totals of each order. Both totals are aggregated in a single shuffle."""
    item_total = F.zeroifnull("price") + F.zeroifnull("freight_value")
    billed_df = items.withColumn("billed", item_total)
    paid_df = payments.withColumn("paid", F.zeroifnull("payment_value"))
    combined_df = _drop_null_order_ids(
        billed_df.unionByName(paid_df, allowMissingColumns=True)
    )
    difference = F.col("difference")
    outcome = (
        F.when(F.isnull("billed"), "no_items")
        .when(F.isnull("paid"), "no_payment")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("balanced")
    )
    return (
        repartition_unless_skewed(combined_df, "order_id")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.sum("billed").cast(MONEY_TYPE).alias("billed"),
            F.sum("paid").cast(MONEY_TYPE).alias("paid"),
        )
        .withColumn("difference", (F.col("paid") - F.col("billed")).cast(MONEY_TYPE))
        .withColumn("outcome", outcome)
    )


def aggregate_monthly_category_revenue(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate item and order counts, revenue and freight of confirmed orders by purchase month and category."""
    order_months = (
        int_orders_clean(stg_orders(orders))
        .groupBy("order_id")
        .agg(month_start(F.min("order_purchase_timestamp")).alias("purchase_month"))
        .dropna()
    )
    items = _drop_null_order_ids(items)
    items_with_category = skew_join(
        items, get_product_categories(products), "product_id", "left"
    )
    distinct_items = repartition_unless_skewed(
        items_with_category, "order_id", keys_from=items
    ).distinct()
    items_with_month = skew_join(
        distinct_items.select("order_id", CATEGORY, "price", "freight_value"),
        order_months,
        "order_id",
        keys_from=items,
    )
    return items_with_month.groupBy("purchase_month", CATEGORY).agg(
        F.count("*").alias("item_count"),
        F.count_distinct("order_id").alias("cnt_distinct_order"),
        _sum_money("price").alias("revenue"),
        _sum_money("freight_value").alias("freight"),
    )


def seller_scorecard(
    items: DataFrame, reviews: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute each seller's sales volume, revenue and mean review score.

    Items are pre-aggregated by seller and order, and reviews by order, to avoid join fan-out.
    """
    seller_orders = (
        repartition_unless_skewed(items, "order_id")
        .where(F.isnotnull("seller_id"))
        .distinct()
        .groupBy("seller_id", "order_id")
        .agg(F.count("*").alias("items"), F.sum("price").alias("price"))
    )
    order_scores = (
        repartition_unless_skewed(_drop_null_order_ids(reviews), "order_id")
        .where(F.col("review_score").between(1, 5))
        .distinct()
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("score"))
    )
    seller_totals = (
        skew_join(seller_orders, order_scores, "order_id", "left", keys_from=items)
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("item_count"),
            F.count("order_id").alias("order_count"),
            _sum_money("price").alias("revenue"),
            F.count("score").alias("reviewed_orders"),
            F.avg("score").alias("mean_score"),
        )
    )
    seller_states = sellers.groupBy("seller_id").agg(
        F.min("seller_state").alias("seller_state")
    )
    return seller_states.join(seller_totals, "seller_id", "right")


def find_frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_orders: int = 2,
    support_denominator: int = 5_000,
) -> DataFrame:
    """Find frequent itemsets of two or more product categories.

    An itemset must appear in at least ``min_orders`` orders and have a support of at least ``1 / support_denominator``.
    FP-growth merges identical baskets into prefix trees within each task, so no basket is expanded into its subsets.
    """
    order_products = items.select("order_id", "product_id").dropna()
    baskets = (
        skew_join(order_products, get_product_categories(products), "product_id")
        .groupBy("order_id")
        .agg(F.collect_set(CATEGORY).alias("items"))
        .select("items")
    )
    with cached(baskets):
        is_multi_category = F.size("items") > 1
        basket_count, multi_category_count = baskets.agg(
            F.count("*"), F.count_if(is_multi_category)
        ).first()
        min_frequency = max(min_orders, -(-basket_count // support_denominator))
        # Only multi-category baskets can contain these itemsets, so minSupport is rescaled to that subset.
        fp_growth = FPGrowth(
            minSupport=min((min_frequency - 0.5) / max(multi_category_count, 1), 1.0)
        )
        itemsets = fp_growth.fit(baskets.where(is_multi_category)).freqItemsets.where(
            is_multi_category & (F.col("freq") >= min_frequency)
        )
        return scratch.save(
            itemsets.select(
                F.sort_array("items").alias("categories"),
                F.size("items").alias("set_size"),
                F.col("freq").alias("order_count"),
                (F.col("freq") / max(basket_count, 1)).alias("support"),
            )
        )
