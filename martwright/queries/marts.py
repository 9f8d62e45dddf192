"""Facts, dimensions and cleaned tables built on the loaded marketplace tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import scratch
from martwright.plans import (
    customers,
    geography,
    logistics,
    order_versions,
    places,
    products,
    reviews,
    sales,
)
from martwright.plans.shop_tables import TABLE_COLUMNS, SHOP_FEED
from martwright.queries.inputs import read_model_sources, read_purchases
from martwright.sinks.warehouse import Warehouse
from martwright.sources import csv_content
from martwright.sources.tables import read_table, read_tables


def _publish_table(name: str, rows: DataFrame) -> DataFrame:
    return Warehouse.temporary(rows.sparkSession).publish(name, rows)


def fact_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exact distinct order and customer counts by city, state, year and grand total.

    Distinct counts are not additive: summing the geography fact would count a customer once per location and year.
    """
    return geography.rollup(read_purchases(spark, data_dir))


def fact_geography_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography fact with approximate distinct counts.

    Shuffles sketches instead of IDs. Intended for dashboards that can tolerate an error of a few percent.
    """
    return geography.build_approximate_fact(read_purchases(spark, data_dir))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities by customer count for each state and year.

    Their shares show how concentrated a state's business is.
    """
    return geography.top_cities(read_purchases(spark, data_dir))


def customer_reach_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over long periods using only persisted monthly sketches.

    The sketches can be merged for any other period or set of states without rescanning the orders.
    """
    sketches_df = _publish_table(
        "customer_reach_monthly",
        geography.build_monthly_reach_sketches(read_purchases(spark, data_dir)),
    )
    return geography.estimate_reach(sketches_df)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily orders and rolling 28-day active customers per state.

    The window smooths day-of-week effects and counts each customer once, regardless of order count.
    """
    return customers.compute_rolling_activity(read_purchases(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-purchase month.

    This separates growth from new customers and growth from returning customers.
    """
    return customers.compute_cohort_retention(read_purchases(spark, data_dir))


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer address dimension with validity periods (SCD Type 2).

    Supports point-in-time joins from an order to the customer's address at the time of purchase.
    """
    return _publish_table(
        "dim_customer_address",
        customers.build_address_history(*read_model_sources(spark, data_dir)),
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group person IDs that are linked by shared customer records.

    Counting identity groups instead of IDs avoids double counting a person.
    """
    return customers.resolve_identities(read_table(spark, data_dir, "shop_customers"))


def source_dev_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a 10% sample of customers with all their orders and return per-customer row counts for both tables.

    The sample is deterministic and preserves referential integrity, so it is suitable for model development.
    """
    warehouse = Warehouse.temporary(spark)
    sampled_orders, sampled_customers = customers.sample_sources(
        *read_model_sources(spark, data_dir)
    )
    order_rows = warehouse.publish("shop_orders", sampled_orders).select(
        "customer_id", F.lit(True).alias("is_order")
    )
    customer_rows = warehouse.publish("shop_customers", sampled_customers).select(
        "customer_id", F.lit(False)
    )
    is_order = F.col("is_order")
    count_exprs = [
        F.count_if(~is_order).alias("customer_rows"),
        F.count_if(is_order).alias("order_rows"),
    ]
    return order_rows.union(customer_rows).groupBy("customer_id").agg(*count_exprs)


def orders_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current version of each order.

    The source contains multiple versions of an order, which would cause join fan-out.
    """
    return _publish_table(
        "orders_current",
        order_versions.get_current_versions(read_table(spark, data_dir, "shop_orders")),
    )


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order items fact, enriched with order and customer attributes.

    Duplicate orders and customers never fan out a line item, so its amounts are additive.
    """
    tables = read_tables(
        spark, data_dir, "shop_order_items", "shop_orders", "shop_customers"
    )
    return _publish_table("fact_order_items", sales.fact_order_items(*tables))


def category_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly revenue by product category.

    Includes only shipped, approved and delivered orders. Duplicate rows are counted once.
    """
    tables = read_tables(
        spark, data_dir, "shop_order_items", "shop_orders", "shop_products"
    )
    return _publish_table(
        "fact_category_revenue", sales.aggregate_monthly_category_revenue(*tables)
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales volume, revenue and review scores per seller.

    Orders are weighted equally in the score, regardless of their number of line items and reviews.
    """
    tables = read_tables(
        spark, data_dir, "shop_order_items", "shop_order_reviews", "shop_sellers"
    )
    return sales.seller_scorecard(*tables)


def category_basket_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories purchased in the same order.

    These are candidates for bundling and for shipping from the same location.
    """
    return sales.find_frequent_category_sets(
        *read_tables(spark, data_dir, "shop_order_items", "shop_products")
    )


def product_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product weights and dimensions with mean values.

    Freight estimates need all four measures. The category mean is more accurate than the global mean.
    """
    return products.impute_measures(read_table(spark, data_dir, "shop_products"))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension: one row per person, with recency, frequency and monetary (RFM) scores.

    Marketing segments on these scores: high value with low recency indicates a valuable customer at risk of churn.
    """
    payments_df = read_table(spark, data_dir, "shop_order_payments")
    with scratch.job(spark):
        return _publish_table(
            "dim_customers",
            customers.build_buyer_dimension(
                read_purchases(spark, data_dir), payments_df
            ),
        )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per product, with English category names from the landed translation files.

    The source catalog contains duplicate products, so it is not safe to join directly.
    """
    products_df, landed_files_df = read_tables(
        spark, data_dir, "shop_products", "landed_files"
    )
    table_name = "PRODUCT_CATEGORY_NAME_TRANSLATION"
    translations_df = csv_content.records(
        SHOP_FEED.only(table_name).split_current(landed_files_df),
        TABLE_COLUMNS[table_name],
    )
    return _publish_table(
        "dim_products", products.build_product_dimension(products_df, translations_df)
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery time and late deliveries per state and month.

    Shows where and when the estimated delivery date is missed.
    """
    return logistics.compute_delivery_performance(*read_model_sources(spark, data_dir))


def delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of delivery time per month.

    The slowest deliveries drive customer complaints, but the mean hides them.
    """
    return logistics.compute_delivery_time_quantiles(
        read_table(spark, data_dir, "shop_orders")
    )


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight cost by seller-to-customer distance.

    Shows whether freight charges correlate with shipping distance.
    """
    table_names = (
        "shop_order_items",
        "shop_orders",
        "shop_customers",
        "shop_sellers",
        "shop_geolocation",
    )
    return logistics.aggregate_freight_by_distance(
        *read_tables(spark, data_dir, *table_names)
    )


def zip_prefix_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one location per zip prefix.

    The source has many coordinates per prefix, so joining it directly would fan out customer and seller rows.
    """
    return _publish_table(
        "dim_zip_location",
        places.build_zip_locations(read_table(spark, data_dir, "shop_geolocation")),
    )


def city_name_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city name variant to its canonical spelling.

    Differences in case, accents or whitespace split one city across multiple rows of the geography fact.
    """
    tables = read_tables(
        spark, data_dir, "shop_customers", "shop_sellers", "shop_geolocation"
    )
    return places.standardize_city_names(*tables)


def review_encoding_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mojibake in review messages.

    Decoding UTF-8 files as ISO-8859-1 corrupts every accented character, and some text was misdecoded more than once.
    """
    return reviews.repair_message_encoding(
        read_table(spark, data_dir, "shop_order_reviews")
    )


def reviews_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews to CSV and read them back.

    Free text with quotes and line breaks is easily corrupted in CSV; the round trip shows that it is preserved.
    """
    export_dir = scratch.new_folder(spark, "reviews_csv")
    reviews.export_reviews(
        read_table(spark, data_dir, "shop_order_reviews"), export_dir
    )
    return reviews.read_exported_reviews(spark, export_dir)
