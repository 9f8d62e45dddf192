"""Order versioning: current versions in the source, upserts from delivered files, and status history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright import scratch
from martwright.functions.times import parse_time, format_period
from martwright.operators.cleaning import select_by_name
from martwright.operators.joins import repartition_unless_skewed, skew_join
from martwright.operators.picking import get_max_row_per_key, nulls_last
from martwright.operators.timelines import build_validity_periods
from martwright.plans.shop_tables import ORDER_COLUMNS, ORDER_STEP_COLUMNS, SHOP_FEED
from martwright.sinks.warehouse import PERIOD_COLUMN, Warehouse, periods_of
from martwright.sources import csv_content
from martwright.sources.deliveries import (
    ARRIVAL_ORDER,
    as_arrivals,
    materialize_split_files,
)

ORDER_FEED = SHOP_FEED.only("SHOP_ORDERS")
MERGED_ORDERS_TABLE = "shop_orders_merged"
MERGE_QUARANTINE_TABLE = "shop_orders_merge_quarantine"


def get_current_versions(orders: DataFrame) -> DataFrame:
    """Deduplicate to the most complete row per order id, adding the order's row count and distinct version count.

    The row with the most parseable step timestamps is kept. Ties go to the smallest row, so the result is deterministic.
    """
    partitioned_orders = repartition_unless_skewed(
        orders.where(F.isnotnull("order_id")), "order_id"
    )
    versions = partitioned_orders.groupBy(*ORDER_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    missing_step_count = sum(
        parse_time(step).isNull().cast("int") for step in ORDER_STEP_COLUMNS
    )
    value_columns = ORDER_COLUMNS[1:]
    candidates = versions.select(
        "order_id",
        "copies",
        F.struct(missing_step_count, *nulls_last(*value_columns)).alias("version"),
    )
    return (
        candidates.groupBy("order_id")
        .agg(
            F.min("version").alias("version"),
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
        )
        .select(
            "order_id",
            *(f"version.{name}" for name in value_columns),
            "row_count",
            "version_count",
        )
    )


def _split_order_files(arrivals: DataFrame) -> DataFrame:
    return ORDER_FEED.split(ORDER_FEED.listed(arrivals))


def _purchase_period() -> Column:
    return format_period(parse_time("order_purchase_timestamp")).alias(PERIOD_COLUMN)


def init_merged_orders(orders: DataFrame, warehouse: Warehouse) -> None:
    """Create or overwrite the merge target with a copy of ``orders``, partitioned by purchase month."""
    initial_rows = select_by_name(orders, ORDER_COLUMNS, "The orders source").select(
        "*",
        F.lit("kept").alias("merge_action"),
        F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
        _purchase_period(),
    )
    target = warehouse.period_table(MERGED_ORDERS_TABLE)
    target.begin_update(initial_rows.schema)
    target.finish_update(initial_rows, target.periods())


def _get_rejected_records(files: DataFrame, records: DataFrame) -> DataFrame:
    missing_id_records = records.where(F.isnull("order_id")).select(
        "path",
        "file_id",
        "record_number",
        F.lit("no_order_id").alias("reason"),
        F.to_json(F.struct(*ORDER_COLUMNS)).alias("raw_record"),
    )
    return csv_content.malformed_records(files, ["path", "file_id"]).unionByName(
        missing_id_records
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return the last record from the latest arrival for each order id, projected to the target schema."""
    valid_records = records.where(F.isnotnull("order_id")).drop("path")
    return get_max_row_per_key(
        valid_records, ["order_id"], [*ARRIVAL_ORDER, "record_number"]
    ).select(
        *ORDER_COLUMNS,
        F.lit("inserted").alias("merge_action"),
        "file_id",
        "arrived_at",
        _purchase_period(),
    )


def _detect_changes(latest_records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the records to upsert, with their ``merge_action`` and the ``old_periods`` of the rows they replace."""
    lineage = existing.select("order_id", "merge_action", *ARRIVAL_ORDER, PERIOD_COLUMN)
    matches = (
        skew_join(lineage, latest_records.select("order_id"), "order_id")
        .groupBy("order_id")
        .agg(
            F.max(F.when(F.isnotnull("file_id"), F.struct(*ARRIVAL_ORDER))).alias(
                "merged_from"
            ),
            F.max(F.col("merge_action") != "inserted").alias("is_original"),
            F.collect_set(PERIOD_COLUMN).alias("old_periods"),
        )
    )
    return (
        latest_records.join(matches, "order_id", "left")
        .where(
            F.isnull("merged_from") | (F.col("merged_from") < F.struct(*ARRIVAL_ORDER))
        )
        .withColumn(
            "merge_action",
            F.when(F.col("is_original"), "updated").otherwise("inserted"),
        )
        .select(*existing.columns, "old_periods")
    )


def merge_order_files(
    deliveries: DataFrame | str, warehouse: Warehouse, batch: int = 1
) -> list[str]:
    """Upsert every arrival of the orders file into the target by order id, and return the affected purchase months.

    The last record of the latest arrival replaces all existing rows with its id. Target rows track their source arrival,
    so merging the same file again, or an older one, is a no-op. Only purchase month partitions that lose or gain a row
    are rewritten. Malformed records and records without an id are written to the quarantine table under ``batch``.
    """
    target = warehouse.period_table(MERGED_ORDERS_TABLE)
    with scratch.job(warehouse.spark) as scratch_space:
        files = materialize_split_files(
            _split_order_files(as_arrivals(warehouse.spark, deliveries)), scratch_space
        )
        records = csv_content.records(
            files, ORDER_COLUMNS, ["path", *ARRIVAL_ORDER], numbered=True
        )
        warehouse.batch_table(MERGE_QUARANTINE_TABLE).write(
            _get_rejected_records(files, records), batch
        )

        latest_records = scratch_space.save(_get_latest_records(records))
        existing = target.begin_update(latest_records.schema)
        upserts = scratch_space.save(_detect_changes(latest_records, existing))
        affected_periods = periods_of(
            upserts.select(PERIOD_COLUMN).union(
                upserts.select(F.explode("old_periods"))
            )
        )
        affected_rows = existing.where(F.col(PERIOD_COLUMN).isin(affected_periods))
        unchanged_rows = skew_join(
            affected_rows, upserts.select("order_id"), "order_id", "left_anti"
        )
        target.finish_update(
            unchanged_rows.unionByName(upserts.drop("old_periods")), affected_periods
        )
    return affected_periods


def build_status_history(orders: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per order: the source status, then one version per delivered file that changed it.

    A merge keeps only an order's latest record; this shows its known status at each point in time. The source status
    comes from the order's current version and has a null ``valid_from``. Records without a status are ignored.
    """
    min_timestamp = F.lit("0001-01-01").cast("timestamp_ntz")
    initial_statuses = (
        get_current_versions(orders)
        .select("order_id", "order_status", min_timestamp.alias("arrived_at"))
        .dropna()
    )
    files = _split_order_files(arrivals).repartition("file_id", "lines_before")
    status_updates = csv_content.records(
        files, ["order_id", "order_status"], ARRIVAL_ORDER, numbered=True
    ).dropna()
    latest_updates = get_max_row_per_key(
        status_updates, ["order_id", "arrived_at"], ["file_id", "record_number"]
    )
    statuses = initial_statuses.union(latest_updates.select(initial_statuses.columns))
    periods = build_validity_periods(statuses, "order_id", "arrived_at", "order_status")
    return periods.withColumn("valid_from", F.nullif("valid_from", min_timestamp))
