"""Data quality audits of the marketplace tables, covering model assumptions that are not validated on load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import parse_zip_prefix
from martwright.functions.times import convert_zone_sql, parse_time
from martwright.operators.cleaning import find_unreadable_values
from martwright.operators.data_tests import (
    WARN,
    DataTest,
    accepted_values,
    evaluate,
    get_failing_rows,
    in_range,
    non_negative,
)
from martwright.operators.profiling import (
    find_frequent_values,
    count_key_violations,
    count_foreign_key_violations,
    union_all,
)
from martwright.operators.sizing import with_columns_once
from martwright.plans import models
from martwright.plans.shop_tables import ORDER_STEP_COLUMNS, ORDER_TIMESTAMP_COLUMNS

TABLE_KEYS = {
    "shop_orders": ("order_id",),
    "shop_customers": ("customer_id",),
    "shop_order_items": ("order_id", "order_item_id"),
    "shop_order_payments": ("order_id", "payment_sequential"),
    "shop_order_reviews": ("review_id",),
    "shop_products": ("product_id",),
    "shop_sellers": ("seller_id",),
}
# Maps each parent table to the child tables that reference its primary key through a foreign key of the same name.
CHILD_TABLES = {
    "shop_customers": ("shop_orders",),
    "shop_orders": ("shop_order_items", "shop_order_payments", "shop_order_reviews"),
    "shop_products": ("shop_order_items",),
    "shop_sellers": ("shop_order_items",),
}
ORDER_STATUSES = (
    *models.CONFIRMED_STATUSES,
    "created",
    "invoiced",
    "processing",
    "canceled",
    "unavailable",
)
CANDIDATE_TIMEZONES = ("UTC", "America/Los_Angeles", models.SHOP_TIMEZONE)


def find_cast_failures(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each value that staging cannot cast, with its row count. These values would fail a strict build."""
    sources = {
        "shop_orders": (
            orders,
            {name: parse_time(name) for name in ORDER_TIMESTAMP_COLUMNS},
        ),
        "shop_customers": (
            customers,
            {models.CUSTOMER_ZIP: parse_zip_prefix(models.CUSTOMER_ZIP)},
        ),
    }
    cast_failures = union_all(
        find_unreadable_values(df, conversions).withColumn("source_table", F.lit(name))
        for name, (df, conversions) in sources.items()
    )
    return cast_failures.groupBy("source_table", "column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def run_key_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count primary key violations per table, with status ``warn`` if any key is null or duplicated."""
    violation_counts = union_all(
        count_key_violations(tables[name], key_columns).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key_columns in TABLE_KEYS.items()
    )
    has_violations = (F.col("null_key_rows") > 0) | (F.col("repeated_keys") > 0)
    return violation_counts.withColumn(
        "status", F.when(has_violations, "warn").otherwise("pass")
    )


def run_relationship_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that a join would drop or duplicate for each foreign key relationship."""
    return union_all(
        count_foreign_key_violations(
            {name: tables[name] for name in children},
            tables[parent],
            *TABLE_KEYS[parent],
        )
        for parent, children in CHILD_TABLES.items()
    )


def run_value_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the failing rows for each column value test, scanning each table once.

    All tests only warn, because the marts either filter out these rows or use them as is. Nulls pass every test.
    """
    tests_by_table = {
        "shop_orders": [accepted_values("order_status", ORDER_STATUSES, WARN)],
        "shop_order_items": [
            non_negative("price", WARN),
            non_negative("freight_value", WARN),
        ],
        "shop_order_payments": [non_negative("payment_value", WARN)],
        "shop_order_reviews": [in_range("review_score", 1, 5, WARN)],
        "shop_products": [
            DataTest("product_weight_g_positive", F.col("product_weight_g") <= 0, WARN)
        ],
        "shop_geolocation": [
            in_range("geolocation_lat", -90, 90, WARN),
            in_range("geolocation_lng", -180, 180, WARN),
        ],
    }
    return union_all(
        evaluate(tables[name], tests).select(F.lit(name).alias("table_name"), "*")
        for name, tests in tests_by_table.items()
    )


def find_timeline_failures(orders: DataFrame) -> DataFrame:
    """Find orders whose timestamps are out of sequence or inconsistent with their status, with failing row counts."""
    timestamp_exprs = {
        f"parsed_{name}": parse_time(name) for name in ORDER_STEP_COLUMNS
    }
    parsed_orders = with_columns_once(orders, **timestamp_exprs)
    purchased_at, approved_at, shipped_at, delivered_at = map(F.col, timestamp_exprs)
    tests = [
        DataTest("approved_before_purchase", approved_at < purchased_at),
        DataTest("carrier_before_approval", shipped_at < approved_at),
        DataTest("delivery_before_carrier", delivered_at < shipped_at),
        DataTest(
            "delivered_without_date",
            (F.col("order_status") == "delivered") & delivered_at.isNull(),
        ),
    ]
    return (
        get_failing_rows(parsed_orders, tests)
        .groupBy("test_name", "order_id")
        .agg(F.count("*").alias("failing_rows"))
    )


def count_timezone_shifts(
    orders: DataFrame, timezones: tuple[str, ...] = CANDIDATE_TIMEZONES
) -> DataFrame:
    """Count purchases whose date or year changes when converted from each candidate source time zone to shop time."""
    source_ts = F.col("written")
    converted_ts = F.col("converted")
    conversions = {
        tz: F.expr(convert_zone_sql("written", tz, models.SHOP_TIMEZONE))
        for tz in timezones
    }
    conversion_structs = [
        F.struct(F.lit(tz).alias("source_zone"), conversions[tz].alias("converted"))
        for tz in timezones
    ]
    return (
        with_columns_once(
            models.int_orders_clean(orders),
            written=parse_time("order_purchase_timestamp"),
        )
        .where(source_ts.isNotNull())
        .select(source_ts, F.inline(F.array(*conversion_structs)))
        .groupBy("source_zone", models.purchase_year("converted"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.to_date(converted_ts) != F.to_date(source_ts)).alias(
                "date_changed"
            ),
            F.count_if(F.year(converted_ts) != F.year(source_ts)).alias("year_changed"),
        )
    )


def find_frequent_join_keys(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find skewed join keys: customer, seller and product IDs in roughly 1% or more of their table's rows."""
    join_keys = [(orders, "customer_id"), (items, "seller_id"), (items, "product_id")]
    return union_all(find_frequent_values(df, key) for df, key in join_keys)
