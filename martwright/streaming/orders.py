"""Incrementally update order fact tables from streams of orders and reviews."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright import scratch
from martwright.functions.times import parse_time, time_slot
from martwright.plans import geography_refresh
from martwright.sinks.keyed_log import KeyedLog, KeyedTable
from martwright.sinks.warehouse import Warehouse
from martwright.streaming.batches import for_each_batch

GEOGRAPHY_TABLE = "fact_geography_streamed"
MATCHES_TABLE = "order_review_matches"

_ORDER_KEY = ["order_id", "purchased_at"]
_REVIEW_COLUMNS = ["order_id", "review_id", "review_score", "answered_at"]


def keep_geography_fact(
    orders: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the geography fact table, with exact distinct counts, from an orders stream and a static customers table.

    Each micro-batch runs one ``geography_refresh`` batch. Customers are read once per run, with the first batch;
    any added since the previous run are then also joined to earlier orders.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal customers
        if geography_refresh.refresh_fact(
            batch_df, customers, warehouse, batch_id, GEOGRAPHY_TABLE
        ):
            customers = customers.limit(0)

    return for_each_batch(orders, process_batch, warehouse, GEOGRAPHY_TABLE, every)


def _join_orders_to_reviews(
    orders: DataFrame, reviews: DataFrame, within: timedelta
) -> DataFrame:
    """Left join distinct orders to the reviews answered at most ``within`` after purchase.

    The join key includes a time bucket, so a hot order ID does not pair purchases with reviews years apart.
    """
    bucket_seconds = int(within.total_seconds())
    review_bucket = time_slot(F.col("answered_at"), bucket_seconds)
    matches = (
        orders.withColumn("slot", time_slot(F.col("purchased_at"), bucket_seconds))
        .join(
            reviews.withColumn(
                "slot", F.explode(F.array(review_bucket - 1, review_bucket))
            ),
            ["order_id", "slot"],
        )
        .where(
            F.col("answered_at").between(
                F.col("purchased_at"), F.col("purchased_at") + F.lit(within)
            )
        )
        .drop("slot")
    )
    unmatched = orders.join(
        matches.select(_ORDER_KEY).distinct(), _ORDER_KEY, "left_anti"
    )
    return matches.unionByName(unmatched, allowMissingColumns=True)


def match_reviews(
    orders: DataFrame,
    reviews: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    within: timedelta = timedelta(days=60),
) -> StreamingQuery:
    """Maintain a table of orders left joined to the reviews answered at most ``within`` after purchase.

    Spark's stream-stream outer join requires watermarks and would drop late data. Instead, both sides are stored in a
    log, and each micro-batch recomputes the join only for the order IDs it contains.
    """
    purchase_events = orders.select(
        "order_id", parse_time("order_purchase_timestamp").alias("purchased_at")
    )
    review_events = reviews.withColumn(
        "answered_at", parse_time("review_answer_timestamp")
    ).select(_REVIEW_COLUMNS)
    review_events = review_events.dropna(subset=["order_id", "answered_at"])
    events = purchase_events.dropna().unionByName(
        review_events, allowMissingColumns=True
    )
    log = KeyedLog(warehouse, f"{MATCHES_TABLE}_events", ["order_id"])
    table = KeyedTable(warehouse, MATCHES_TABLE, ["order_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.append(batch_df, batch_id)
        logged_events = scratch.save(log.look_up(log.batch(batch_id)))
        logged_reviews = (
            logged_events.where(F.isnotnull("answered_at"))
            .select(_REVIEW_COLUMNS)
            .distinct()
        )
        table.append(
            _join_orders_to_reviews(
                logged_events.select(_ORDER_KEY).dropna().distinct(),
                logged_reviews,
                within,
            ),
            batch_id,
        )

    return for_each_batch(events, process_batch, warehouse, MATCHES_TABLE, every)
