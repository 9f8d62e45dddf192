"""Customer models: address history, activity over time, and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright import scratch
from martwright.functions.times import month_start, parse_time
from martwright.operators.components import connected_components
from martwright.operators.distinct_counts import daily_and_rolling_distinct
from martwright.operators.joins import repartition_unless_skewed, skew_join
from martwright.operators.quantiles import with_quantile_buckets
from martwright.operators.sizing import materialize_for_join
from martwright.operators.timelines import build_validity_periods
from martwright.plans.models import GEOGRAPHY_COUNTS, join_buyer_columns

PERSON_KEY = "customer_unique_id"

_SAMPLE_RESOLUTION = 1_000_000


def build_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one versioned row per period in which a buyer ordered to the same city.

    Timestamps stay in the source time zone. If several addresses share a timestamp, the smallest is used.
    """
    order_times = orders.select(
        "customer_id", parse_time("order_purchase_timestamp").alias("time")
    )
    buyer_columns = [PERSON_KEY, "customer_state", "customer_city"]
    joined = join_buyer_columns(
        order_times.dropna(),
        customers.dropna(subset=buyer_columns),
        *buyer_columns,
        source=orders,
    )
    addresses = joined.select(
        PERSON_KEY, "time", F.struct("customer_state", "customer_city").alias("address")
    )
    periods = build_validity_periods(addresses, PERSON_KEY, "time", "address")
    return periods.select(PERSON_KEY, "version", "address.*", "valid_from", "valid_to")


def build_buyer_dimension(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Build one row per buyer with first and last purchase dates, order count, total paid, and RFM scores.

    Each score is the buyer's quintile (1 to 5) among all buyers. An order with several buyers counts in full for each.
    """
    purchase_date = F.col("order_purchase_date")
    payment_value = F.col("payment_value")
    buyer_orders = (
        purchases.dropna(subset=["order_id", PERSON_KEY, "order_purchase_date"])
        .groupBy(PERSON_KEY, "order_id")
        .agg(
            F.min(purchase_date).alias("first_day"),
            F.max(purchase_date).alias("last_day"),
        )
    )
    order_totals = (
        repartition_unless_skewed(payments, "order_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum(payment_value).alias("payment_value"))
    )
    buyers = (
        skew_join(materialize_for_join(buyer_orders), order_totals, "order_id", "left")
        .groupBy(PERSON_KEY)
        .agg(
            F.min("first_day").alias("first_purchase_date"),
            F.max("last_day").alias("last_purchase_date"),
            F.count("*").alias("order_count"),
            F.zeroifnull(F.sum(payment_value))
            .cast("decimal(22,2)")
            .alias("total_paid"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_purchase_date"),
        "frequency_score": F.col("order_count"),
        "value_score": F.col("total_paid"),
    }
    return with_quantile_buckets(scratch.save(buyers), measures, 5)


def compute_rolling_activity(purchases: DataFrame, days: int = 28) -> DataFrame:
    """Count distinct orders and buyers per state and purchase date, plus distinct buyers over the last ``days`` days."""
    return daily_and_rolling_distinct(
        purchases.where(F.isnotnull("order_purchase_date")),
        group="customer_state",
        day="order_purchase_date",
        measures=GEOGRAPHY_COUNTS,
        rolling="cnt_distinct_customer",
        days=days,
        output=f"customers_{days}d",
    )


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly active buyers and retention for cohorts defined by first purchase month."""
    active_months = (
        purchases.select(
            PERSON_KEY, month_start(F.col("order_purchase_date")).alias("month")
        )
        .dropna()
        .distinct()
    )
    # After ``distinct``, each buyer has at most one row per calendar month, regardless of order count.
    cohorts = active_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(PERSON_KEY))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        cohorts.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each person id with the minimum id and size of its connected component, linked by shared customer records.

    Ids on a record are linked to its minimum id rather than pairwise, so the edge count never exceeds the row count.
    """
    id_pairs = customers.select("customer_id", PERSON_KEY).where(
        F.isnotnull(PERSON_KEY)
    )
    shared_records = (
        id_pairs.groupBy("customer_id")
        .agg(F.min(PERSON_KEY).alias("smallest"), F.max(PERSON_KEY).alias("greatest"))
        .where("smallest != greatest")
        .drop("greatest")
    )
    edges = (
        skew_join(id_pairs, shared_records, "customer_id")
        .select(PERSON_KEY, "smallest")
        .distinct()
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("root").agg((F.count("*") + 1).alias("size"))
    memberships = skew_join(components, component_sizes, "root").unionByName(
        component_sizes.withColumn("node", F.col("root"))
    )
    return (
        id_pairs.select(PERSON_KEY)
        .distinct()
        .join(memberships.withColumnRenamed("node", PERSON_KEY), PERSON_KEY, "left")
        .select(
            PERSON_KEY,
            F.coalesce("root", PERSON_KEY).alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def _is_sampled(fraction: float, seed: int) -> Column:
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "customer_id"), F.lit(_SAMPLE_RESOLUTION)
    )
    return F.isnotnull("customer_id") & (hash_bucket < fraction * _SAMPLE_RESOLUTION)


def sample_sources(
    orders: DataFrame, customers: DataFrame, fraction: float = 0.1, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the order and customer rows for a deterministic sample of customers, preserving referential integrity.

    Sampling depends only on a hash of the customer id, so both sources are filtered before the join.
    """
    sampled_customers = customers.where(_is_sampled(fraction, seed))
    sampled_orders = orders.where(_is_sampled(fraction, seed))
    matched_orders = skew_join(
        sampled_orders,
        sampled_customers.select("customer_id").distinct(),
        "customer_id",
        "left_semi",
    )
    return matched_orders.select(orders.columns), sampled_customers
