"""Publish the fact tables from only the delivery folders whose orders and customers pass validation."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright import scratch
from martwright.errors import DataTestError
from martwright.functions.numbers import parse_zip_prefix
from martwright.functions.times import parse_time
from martwright.operators.cleaning import find_unreadable_values
from martwright.plans import build, models, shop_files
from martwright.plans.shop_tables import (
    TABLE_COLUMNS,
    ORDER_TIMESTAMP_COLUMNS,
    SHOP_FEED,
)
from martwright.sinks.warehouse import Warehouse
from martwright.sources import csv_content
from martwright.sources.deliveries import Feed, as_arrivals, materialize_split_files

FAULTS_TABLE = "DELIVERY_FAULTS"
OUTCOMES_TABLE = "DELIVERY_OUTCOMES"
SOURCE_FOLDER_COLUMN = "_SOURCE_FOLDER"

# In priority order: a delivery's outcome is the first fault type that applies to it.
_FAULT_TYPES = ("missing_file", "empty_file", "malformed_record", "bad_time", "bad_zip")
_FILE_KEY = ["folder", "base_name"]
_ROW_COUNT_COLUMNS = ("order_rows", "customer_rows", "joined_rows")


class PublishResult(NamedTuple):
    outcomes: DataFrame
    test_report: DataFrame | None


def _find_faults(folders: DataFrame, files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per ``fault``, with its file and, where applicable, its record number, column and value."""
    location_columns = [*_FILE_KEY, "record_number"]

    def find_parse_failures(table: str, conversions: Mapping[str, Column]) -> DataFrame:
        table_files = files.where(F.col("table_name") == table)
        records = csv_content.records(
            table_files, list(conversions), _FILE_KEY, numbered=True
        )
        return find_unreadable_values(records, conversions, keep=location_columns)

    delivered = csv_content.first_chunk_per_file(files).select(
        *_FILE_KEY, "has_records"
    )
    fault_dfs = (
        folders.withColumn("base_name", F.explode(F.lit(list(feed.files)))).join(
            delivered, _FILE_KEY, "left_anti"
        ),
        delivered.where("NOT has_records").select(_FILE_KEY),
        csv_content.malformed_records(files, _FILE_KEY).select(
            *location_columns, F.col("raw_record").alias("raw_value")
        ),
        find_parse_failures(
            "SHOP_ORDERS", {name: parse_time(name) for name in ORDER_TIMESTAMP_COLUMNS}
        ),
        find_parse_failures(
            "SHOP_CUSTOMERS",
            {models.CUSTOMER_ZIP: parse_zip_prefix(models.CUSTOMER_ZIP)},
        ),
    )
    faults, *remaining_dfs = (
        df.withColumn("fault", F.lit(fault_type))
        for fault_type, df in zip(_FAULT_TYPES, fault_dfs)
    )
    for df in remaining_dfs:
        faults = faults.unionByName(df, allowMissingColumns=True)
    return faults


def _assign_outcomes(folders: DataFrame, faults: DataFrame) -> DataFrame:
    fault = F.col("fault")
    fault_summary = faults.groupBy("folder").agg(
        F.min_by(fault, F.array_position(F.lit(list(_FAULT_TYPES)), fault)).alias(
            "outcome"
        ),
        F.count_if(fault == "bad_time").alias("bad_times"),
        F.count_if(fault == "bad_zip").alias("bad_zips"),
    )
    return folders.join(fault_summary, "folder", "left").fillna("published", "outcome")


def _count_rows_by_folder(warehouse: Warehouse) -> DataFrame:
    """Count order, customer and joined rows per folder. Pre-aggregates by customer so hot keys cause no join fan-out."""
    orders, customers = (
        warehouse.read(name).withColumnRenamed(SOURCE_FOLDER_COLUMN, "folder")
        for name in build.SOURCE_TABLES
    )
    customer_counts = customers.groupBy("customer_id").agg(
        F.count("*").alias("partners")
    )
    joined_counts = (
        models.int_orders_clean(orders)
        .groupBy("folder", "customer_id")
        .count()
        .join(customer_counts, "customer_id")
    )
    row_counts = (
        orders.selectExpr("folder", "1L", "0L", "0L")
        .union(customers.selectExpr("folder", "0L", "1L", "0L"))
        .union(joined_counts.selectExpr("folder", "0L", "0L", "count * partners"))
        .toDF("folder", *_ROW_COUNT_COLUMNS)
    )
    return row_counts.groupBy("folder").agg(
        *(F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS)
    )


def publish_valid_deliveries(
    deliveries: DataFrame | str,
    warehouse: Warehouse,
    stop_on_fault: bool = False,
    source_zone: str | None = "UTC",
    feed: Feed = SHOP_FEED,
) -> PublishResult:
    """Validate each folder's orders and customers, load the valid folders, build models in strict mode and test them.

    Faults are written to ``DELIVERY_FAULTS`` and per-folder outcomes to ``DELIVERY_OUTCOMES``. If no folder passes, the
    published tables are left unchanged and there is no test report. With ``stop_on_fault``, any failing folder also
    leaves them unchanged and raises ``DataTestError``.
    """
    feed = feed.only(*build.SOURCE_TABLES)
    with scratch.job(warehouse.spark) as workspace:
        arrivals = as_arrivals(warehouse.spark, deliveries)
        folders = arrivals.select("folder").distinct()
        files = materialize_split_files(feed.split_current(arrivals), workspace)
        faults = warehouse.publish(FAULTS_TABLE, _find_faults(folders, files, feed))
        if stop_on_fault and not faults.isEmpty():
            raise DataTestError(
                "Some deliveries are faulty, so nothing was published.", faults
            )
        outcomes, test_report = workspace.save(_assign_outcomes(folders, faults)), None
        valid_files = files.join(
            outcomes.where("outcome = 'published'"), "folder", "left_semi"
        )
        valid_files = valid_files.withColumnRenamed("folder", SOURCE_FOLDER_COLUMN)
        if tables := shop_files.parse_tables(
            valid_files,
            feed,
            skip_empty=True,
            declared_columns=TABLE_COLUMNS,
            keep=[SOURCE_FOLDER_COLUMN],
        ):
            shop_files.replace_tables_and_quarantine(tables, valid_files, warehouse)
            build.build_models(
                warehouse, *build.SOURCE_TABLES, source_zone, strict=True
            )
            test_report = build.run_model_tests(warehouse)
            outcomes = outcomes.join(_count_rows_by_folder(warehouse), "folder", "left")
        else:
            outcomes = outcomes.withColumns(
                dict.fromkeys(_ROW_COUNT_COLUMNS, F.lit(0).cast("long"))
            )
        return PublishResult(
            warehouse.publish(OUTCOMES_TABLE, outcomes.fillna(0)), test_report
        )
