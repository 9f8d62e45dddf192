"""Incrementally refresh the geography fact as orders and customers are appended in batches.

Distinct counts are not additive, so a separate members table tracks the ids already counted in each group.
A batch processes only the order-customer pairs that involve one of its rows, and adds only ids that are not yet members.
Orders, customers and members are stored in keyed logs, so a batch reads only the rows that match its own keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright import filesystem, scratch
from martwright.errors import JobError
from martwright.functions.times import UNKNOWN_PERIOD
from martwright.operators.distinct_counts import group_members, member_counts
from martwright.operators.joins import null_safe_join
from martwright.plans import models
from martwright.plans.models import GEOGRAPHY_COUNTS, GEOGRAPHY_GROUP_COLUMNS
from martwright.plans.shop_tables import ORDER_TIMESTAMP_COLUMNS
from martwright.sinks.keyed_log import KeyedLog
from martwright.sinks.warehouse import (
    BATCH_COLUMN,
    PERIOD_COLUMN,
    Warehouse,
    periods_of,
)

FACT = "fact_geography_incremental"

_MEMBER = (*GEOGRAPHY_GROUP_COLUMNS, "measure", "member")


def _read_prior_rows(log: KeyedLog, keys: DataFrame, batch: int) -> DataFrame:
    """Return rows from earlier batches that match ``keys``, materialized so that the history is read only once."""
    return scratch.save(
        log.look_up(keys).where(F.col(BATCH_COLUMN) < batch).drop(BATCH_COLUMN)
    )


def _ingest_customers(
    buyers: DataFrame, new_orders: DataFrame, log: KeyedLog, batch: int
) -> DataFrame:
    """Append new buyer rows, and return all logged rows for the customer ids in ``buyers`` or ``new_orders``."""
    if log.last_batch() is None:
        log.append(buyers, batch)
        return log.batch(batch)
    buyers = scratch.save(buyers)
    prior_customers = _read_prior_rows(
        log, buyers.select("customer_id").union(new_orders.select("customer_id")), batch
    )
    log.append(
        null_safe_join(buyers, prior_customers, buyers.columns, "left_anti"), batch
    )
    return prior_customers.unionByName(log.batch(batch))


def _join_incremental(
    orders: KeyedLog,
    known_customers: DataFrame,
    new_customers: DataFrame,
    batch: int,
    is_first: bool,
) -> DataFrame:
    """Join this batch's orders to ``known_customers`` and prior orders to ``new_customers``, and union the results."""
    joined = models.int_orders_join_customers(orders.batch(batch), known_customers)
    if is_first:
        return joined
    prior_orders = _read_prior_rows(orders, new_customers, batch)
    return joined.unionByName(
        models.int_orders_join_customers(prior_orders, new_customers)
    )


def _increment_fact_counts(
    new_members: DataFrame, warehouse: Warehouse, name: str, batch: int
) -> None:
    """Increment the counts of groups with new members, rewriting only the affected year partitions."""
    period = F.coalesce(
        F.col("order_purchase_year").cast("string"), F.lit(UNKNOWN_PERIOD)
    ).alias(PERIOD_COLUMN)
    increments = scratch.save(
        new_members.groupBy(*GEOGRAPHY_GROUP_COLUMNS)
        .agg(*member_counts(GEOGRAPHY_COUNTS))
        .select("*", F.lit(batch).cast("bigint").alias("last_batch"), period)
    )
    fact = warehouse.period_table(name)
    affected_periods = periods_of(increments)
    existing = fact.begin_update(increments.schema).where(
        F.col(PERIOD_COLUMN).isin(affected_periods)
    )
    if existing.where(F.col("last_batch") >= batch).isEmpty():
        totals = [
            *(F.sum(name).alias(name) for name in GEOGRAPHY_COUNTS),
            F.max("last_batch").alias("last_batch"),
        ]
        fact.finish_update(
            existing.unionByName(increments)
            .groupBy(*GEOGRAPHY_GROUP_COLUMNS, PERIOD_COLUMN)
            .agg(*totals),
            affected_periods,
        )


def _append_new_rows(rows: DataFrame, log: KeyedLog, batch: int) -> None:
    if log.last_batch() not in (None, batch):
        rows = scratch.save(rows)
        rows = null_safe_join(
            rows, log.look_up(rows).drop(BATCH_COLUMN), rows.columns, "left_anti"
        )
    log.append(rows, batch)


def refresh_fact(
    orders: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    batch: int,
    name: str = FACT,
) -> bool:
    """Ingest one batch of new source rows so that the stored fact matches a full rebuild from all batches so far.

    Batch numbers must increase. Rerunning a batch is idempotent, and an interrupted batch must be rerun before the next.
    Returns True if this call ingested the batch, or False if it had already completed.
    """
    spark = warehouse.spark
    marker_dir = f"{warehouse.period_table(name).folder}/_finished_batches"
    order_log = KeyedLog(warehouse, f"{name}_orders", ["customer_id"])
    customer_log = KeyedLog(warehouse, f"{name}_customers", ["customer_id"])
    member_log = KeyedLog(warehouse, f"{name}_members", _MEMBER)
    if filesystem.exists(spark, f"{marker_dir}/{batch}"):
        return False
    if (latest_batch := order_log.last_batch()) not in (None, batch):
        if batch < latest_batch:
            raise JobError(
                f"Batch {batch} is new, but batch {latest_batch} has already been taken in."
            )
        if not filesystem.exists(spark, f"{marker_dir}/{latest_batch}"):
            raise JobError(
                f"Batch {latest_batch} did not finish; run it again before batch {batch}."
            )
    with scratch.job(spark):
        order_log.append(
            models.int_orders_clean(models.stg_orders(orders)).drop(
                *ORDER_TIMESTAMP_COLUMNS[1:]
            ),
            batch,
        )
        buyers = models.deduplicate_buyers(models.stg_customers(customers))
        known_customers = _ingest_customers(
            buyers, order_log.batch(batch), customer_log, batch
        )
        purchases = _join_incremental(
            order_log,
            known_customers,
            customer_log.batch(batch),
            batch,
            is_first=latest_batch is None,
        )
        purchases = purchases.select("*", models.purchase_year())
        _append_new_rows(
            group_members(purchases, GEOGRAPHY_GROUP_COLUMNS, GEOGRAPHY_COUNTS),
            member_log,
            batch,
        )
        _increment_fact_counts(member_log.batch(batch), warehouse, name, batch)
    filesystem.write_note(spark, f"{marker_dir}/{batch}")
    return True


def read_fact(warehouse: Warehouse, name: str = FACT) -> DataFrame:
    return (
        warehouse.period_table(name)
        .read()
        .select(*GEOGRAPHY_GROUP_COLUMNS, *GEOGRAPHY_COUNTS)
    )
