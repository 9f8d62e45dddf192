"""Load jobs and pre-load checks for delivered marketplace files."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import scratch
from martwright.functions.names import column
from martwright.operators.profiling import profile_columns
from martwright.plans import (
    block_exports,
    compaction,
    delivery_checks,
    geography_refresh,
    order_versions,
    shop_files,
)
from martwright.plans.build import SOURCE_TABLES
from martwright.plans.shop_tables import TABLE_COLUMNS, ORDER_COLUMNS, SHOP_FEED
from martwright.queries.inputs import read_model_sources
from martwright.session import create_report_df, run_concurrently
from martwright.sinks.warehouse import BATCH_COLUMN, Warehouse
from martwright.sources.deliveries import get_latest_files
from martwright.sources.tables import read_table, read_tables

# Cutoff date that splits the deliveries into two batches for the incremental loads.
SECOND_BATCH_FROM = date(2020, 4, 1)
# Reference time for the freshness report: the end of the last month of deliveries.
FRESH_AS_OF = datetime(2020, 6, 1)


def _read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _in_first_batch() -> Column:
    return F.to_date("arrived_at") < F.lit(SECOND_BATCH_FROM)


def shop_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the nine tables from the latest files and profile each output column.

    The profile is computed on the written tables, so it shows whether the load dropped or duplicated data.
    """
    warehouse = Warehouse.temporary(spark)
    loaded_tables = shop_files.replace_tables(
        _read_arrivals(spark, data_dir), warehouse, skip_empty=True
    )
    profile = profile_columns(
        spark, {table: warehouse.table(table).read() for table in loaded_tables}
    )
    return profile.select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "total_chars",
    )


def shop_files_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after three loads: the first batch of deliveries, all deliveries, and a full rerun.

    Each path is loaded exactly once: the second run loads only new files, and the third is a no-op.
    """
    warehouse = Warehouse.temporary(spark)
    arrivals = _read_arrivals(spark, data_dir)
    shop_files.import_ledger(read_table(spark, data_dir, "loaded_files"), warehouse)
    for run_arrivals in (arrivals.where(_in_first_batch()), arrivals, arrivals):
        shop_files.append_new_files(run_arrivals, warehouse)
    return shop_files.audit_ledger(warehouse).drop("table_name")


def loaded_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report content statistics and file counts per table after three appends, a compaction and one more load.

    Each append adds small files, which slow down reads; compacting them must leave the rows unchanged.
    """
    warehouse = Warehouse.temporary(spark)
    latest_files = get_latest_files(SHOP_FEED.listed(_read_arrivals(spark, data_dir)))
    for cutoff in (date(2020, 3, 15), date(2020, 4, 15)):
        shop_files.append_new_files(
            latest_files.where(F.to_date("arrived_at") < F.lit(cutoff)), warehouse
        )
    shop_files.append_new_files(latest_files, warehouse)
    layouts_before = compaction.compact_tables(warehouse)
    shop_files.append_new_files(latest_files, warehouse)

    def collect_table_stats(name: str) -> tuple:
        table = warehouse.batch_table(name)
        df = table.read()
        layout = compaction.layout_of(table)
        data_columns = list(
            map(column, df.drop(BATCH_COLUMN, shop_files.SOURCE_FILE_COLUMN).columns)
        )
        stats = df.agg(
            F.count_distinct(shop_files.SOURCE_FILE_COLUMN),
            F.sum(F.size(F.array_compact(F.array(*data_columns)))),
            F.sum(F.length(F.concat_ws("", *data_columns))),
        )
        return (
            name,
            layout.rows,
            *stats.first(),
            layouts_before[name].files,
            layout.files,
            layout.largest_file_rows,
        )

    schema = """table_name string, row_count long, path_count long, value_count long, total_chars long,
        files_before long, files_after long, largest_file_rows long"""
    stats_by_table = run_concurrently(
        spark, {name: partial(collect_table_stats, name) for name in layouts_before}
    )
    return create_report_df(spark, list(stats_by_table.values()), schema)


def review_exports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load review exports delivered as byte blocks, and return each record with its source file and position.

    An export can be gigabytes in size and has multiline messages, so a standard CSV reader cannot split it across tasks.
    """
    warehouse = Warehouse.temporary(spark)
    blocks = read_table(spark, data_dir, "large_file_blocks")
    block_exports.load_exports(
        blocks, warehouse, "review_exports", TABLE_COLUMNS["SHOP_ORDER_REVIEWS"]
    )
    return warehouse.read("review_exports")


def file_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode each file listed in the feed to UTF-8 and flag those that were already UTF-8.

    The copies are for tools that only read UTF-8. Flagged files end up double-encoded and need the sender's attention.
    """
    return delivery_checks.transcode(
        _read_arrivals(spark, data_dir), scratch.new_folder(spark, "utf8")
    )


def file_table_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered path would be loaded, skipped or ignored.

    This is a dry run of the ledger load and does not read file contents.
    """
    return delivery_checks.plan_file_routing(
        *read_tables(spark, data_dir, "landed_files", "loaded_files")
    )


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each folder's nine expected files are missing, are empty or contain malformed records.

    Loading an incomplete folder would leave orders without items or customers.
    """
    return delivery_checks.check_completeness(_read_arrivals(spark, data_dir))


def delivery_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records in the latest files that a load would quarantine, with their location and rejection reason.

    The report is meant to be sent back to the data producer.
    """
    return shop_files.get_malformed_records(
        SHOP_FEED.split_current(_read_arrivals(spark, data_dir))
    )


def delivery_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest files for unparseable headers and for missing, extra, duplicate or reordered columns.

    The load matches columns by name and does not fail on this schema drift.
    """
    return delivery_checks.detect_header_drift(_read_arrivals(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table's files are still arriving and whether the loads are keeping up.

    A mart built on a stalled source looks correct even though its data is stale.
    """
    return delivery_checks.freshness(
        *read_tables(spark, data_dir, "landed_files", "loaded_files"), FRESH_AS_OF
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine tables with inferred column types, and report the types.

    The report shows columns present in only some files, and codes that lose their leading zeros when cast to numbers.
    """
    warehouse = Warehouse.temporary(spark)
    return shop_files.replace_with_inferred_types(
        _read_arrivals(spark, data_dir), warehouse, skip_empty=True
    )


def file_redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each redelivered feed file against its previous version.

    The ledger tracks files by name, so the ledger load would silently skip these corrections.
    """
    return delivery_checks.diff_redeliveries(_read_arrivals(spark, data_dir))


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delivered order files into the orders table and return the result.

    Corrections replace the rows of the matching order without a full reload.
    """
    warehouse = Warehouse.temporary(spark)
    order_versions.init_merged_orders(
        read_table(spark, data_dir, "shop_orders"), warehouse
    )
    order_versions.merge_order_files(_read_arrivals(spark, data_dir), warehouse)
    merged = warehouse.period_table(order_versions.MERGED_ORDERS_TABLE).read()
    return merged.select(*ORDER_COLUMNS, "merge_action", "file_id")


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order status history with validity periods (SCD Type 2) from the source table and later deliveries.

    Unlike an upsert, this preserves how long an order stayed in each status.
    """
    history = order_versions.build_status_history(
        *read_tables(spark, data_dir, "shop_orders", "landed_files")
    )
    return Warehouse.temporary(spark).publish("order_status_history", history)


def fact_geography_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography fact from orders and customers, then refresh it incrementally with two delivery batches.

    Only new order-customer pairs are computed, but the result matches a full rebuild, even with late-arriving customers.
    """
    warehouse = Warehouse.temporary(spark)
    arrivals = _read_arrivals(spark, data_dir)
    geography_refresh.refresh_fact(
        *read_model_sources(spark, data_dir), warehouse, batch=0
    )
    with SHOP_FEED.only(*SOURCE_TABLES).opened(spark, arrivals) as files:
        for batch, in_batch in enumerate(
            (_in_first_batch(), ~_in_first_batch()), start=1
        ):
            batch_dfs = [
                shop_files.parse_table_records(
                    files.where(in_batch), table, TABLE_COLUMNS[table]
                )
                for table in SOURCE_TABLES
            ]
            geography_refresh.refresh_fact(*batch_dfs, warehouse, batch)
    return geography_refresh.read_fact(warehouse)
