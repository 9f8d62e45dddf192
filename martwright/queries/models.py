"""Queries that build and test the core models."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans import build, models, strict_publish
from martwright.session import create_report_df
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_table, table_path


def _source_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in ("shop_orders", "shop_customers")]


def _build_model(model_name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return build.build_models(
        Warehouse.temporary(spark), *_source_paths(data_dir), select=[model_name]
    )[model_name]


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the orders staging view, with timestamps in the shop's time zone.

    All downstream models use these timestamps, so purchase dates are consistent.
    """
    return _build_model("stg_orders", spark, data_dir)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customers staging view, with zip prefixes cast to integers.

    Integer prefixes match even if a leading zero was dropped.
    """
    return _build_model("stg_customers", spark, data_dir)


def int_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the view of shipped, approved and delivered orders.

    The fact tables include only these confirmed orders.
    """
    return _build_model("int_orders_clean", spark, data_dir)


def int_orders_join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the view of shipped, approved and delivered orders joined to customer identity and location.

    This is an inner join: an order appears once per matching customer row, and unmatched orders are dropped.
    """
    return _build_model("int_orders_join_customers", spark, data_dir)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of distinct order and customer counts by year and status.

    No join is required, so orders without a matching customer are included.
    """
    return _build_model("fact_orders", spark, data_dir)


def fact_orders_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of distinct order and customer counts, grouped and sorted by year, status, state and city.

    This is the business-facing table for tracking where customers are located over time.
    """
    return models.sort_geography_fact(
        _build_model("fact_orders_geography", spark, data_dir)
    )


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six models and report each model's materialization and row count.

    The counts help identify where a filter or join dropped or duplicated rows.
    """
    return build.build_report(
        build.build_models(Warehouse.temporary(spark), *_source_paths(data_dir))
    )


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography fact and report the results of its six data tests.

    A null year, status, state or city produces a warning; a negative count fails the run.
    """
    warehouse = Warehouse.temporary(spark)
    build.build_models(
        warehouse, *_source_paths(data_dir), select=["fact_orders_geography"]
    )
    return build.run_model_tests(warehouse)


def files_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files, build and test the models, and return the geography fact.

    This is the end-to-end pipeline that a scheduler would run after each delivery.
    """
    return build.files_to_facts(
        read_table(spark, data_dir, "landed_files"), Warehouse.temporary(spark)
    ).geography


def strict_delivery_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid deliveries and report each delivery's outcome, reason and row count.

    Any validation failure rejects the entire delivery, so facts are never built from a partial load.
    """
    landed_files_df = read_table(spark, data_dir, "landed_files")
    return strict_publish.publish_valid_deliveries(
        landed_files_df, Warehouse.temporary(spark)
    ).outcomes


def warehouse_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model row counts after the build, after a new session appends to the sources, and after a refresh.

    The new session reopens the warehouse from its path alone. Views reflect appends immediately; facts need a refresh.
    """

    def get_row_counts(warehouse: Warehouse) -> dict[tuple[str, str], int]:
        model_dfs = {
            name: warehouse.spark.table(warehouse.table(name).name)
            for name in build.MODEL_DEPENDENCIES
        }
        report_df = build.build_report(model_dfs)
        return {
            (name, materialization): row_count
            for name, materialization, row_count in report_df.collect()
        }

    original = Warehouse.temporary(spark)
    for name in build.SOURCE_TABLES:
        original.batch_table(name).write(
            read_table(spark, data_dir, name.lower()), batch=0
        )
    build.build_models(original)
    stage_counts = [get_row_counts(original)]

    reopened = Warehouse.reopen(
        spark.newSession(), original.location, f"{original.schema}_reopened"
    )
    build.append_to_sources(
        read_table(reopened.spark, data_dir, "landed_files"), reopened, batch=1
    )
    stage_counts.append(get_row_counts(reopened))
    build.refresh_facts(reopened)
    stage_counts.append(get_row_counts(reopened))
    schema_ddl = "model_name string, materialized string, rows_built long, rows_after_append long, rows_after_refresh long"
    return create_report_df(
        spark,
        [
            (*model, *(counts[model] for counts in stage_counts))
            for model in stage_counts[0]
        ],
        schema_ddl,
    )
