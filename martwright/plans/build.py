"""Build the core models as views and tables, test them, and run the end-to-end pipeline from delivered files."""

import logging
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import DateTimeException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import filesystem
from martwright.errors import BuildError, JobError, MissingInputError
from martwright.functions.names import identifier
from martwright.operators import data_tests
from martwright.operators.profiling import union_all
from martwright.plans import models, shop_files
from martwright.plans.shop_tables import TABLE_COLUMNS, SHOP_FEED
from martwright.sinks.quarantine import raise_if_malformed, set_aside
from martwright.sinks.warehouse import Warehouse
from martwright.sources.deliveries import Feed

log = logging.getLogger(__name__)

SOURCE_TABLES = ("SHOP_ORDERS", "SHOP_CUSTOMERS")
# Each model's direct and transitive dependencies, listed in build order.
MODEL_DEPENDENCIES = {
    "stg_orders": (),
    "stg_customers": (),
    "int_orders_clean": ("stg_orders",),
    "int_orders_join_customers": ("stg_orders", "stg_customers"),
    "fact_orders": ("stg_orders", "int_orders_clean"),
    "fact_orders_geography": (
        "stg_orders",
        "stg_customers",
        "int_orders_join_customers",
    ),
}
FACT_TABLES = ("fact_orders", "fact_orders_geography")
TEST_FAILURES_TABLE = "fact_orders_geography_test_failures"


class PipelineResult(NamedTuple):
    rows_loaded: dict[str, int]
    test_report: DataFrame
    geography: DataFrame


def _resolve_source_identifier(warehouse: Warehouse, source: str) -> str:
    """Return the SQL identifier for a source, raising ``MissingInputError`` if it does not exist."""
    spark = warehouse.spark
    if "/" in source:
        exists = filesystem.exists(spark, source)
        name = f"parquet.{identifier(filesystem.qualify_path(spark, source))}"
    elif "." in source:
        exists = spark.catalog.tableExists(source)
        name = source
    else:
        table = warehouse.find(source)
        exists, name = table.exists(), table.name
    if not exists:
        raise MissingInputError(f"Source table {source} does not exist.")
    return name


def _validate_timezone(spark: SparkSession, timezone: str | None) -> None:
    """Fail fast on an invalid time zone. Spark only checks when converting a row, after a working view is replaced."""
    if timezone not in (None, "UTC"):
        try:
            spark.sql(
                "SELECT to_utc_timestamp(current_timestamp(), ?)", [timezone]
            ).collect()
        except DateTimeException as error:
            raise JobError(f"{timezone} is not a time zone.") from error


def _build_geography_fact(
    staged_orders: DataFrame, staged_customers: DataFrame
) -> DataFrame:
    """Build the geography fact. Unlike the published view, it deduplicates customers first to avoid join fan-out."""
    joined = models.int_orders_join_customers(
        staged_orders, models.deduplicate_buyers(staged_customers)
    )
    return models.fact_orders_geography(joined)


def build_models(
    warehouse: Warehouse,
    orders: str = "SHOP_ORDERS",
    customers: str = "SHOP_CUSTOMERS",
    source_zone: str | None = "UTC",
    strict: bool = False,
    select: Iterable[str] = tuple(MODEL_DEPENDENCIES),
) -> dict[str, DataFrame]:
    """Create or replace the four views and two fact tables, or only the models in ``select`` and their dependencies.

    A source is a warehouse table, ``schema.table`` or a Parquet path. If a model fails, its downstream models are
    skipped, the others are still built, and ``BuildError`` is raised at the end. Returns the built models by name.
    They are also registered as temp views, so SQL in this session can query them without the schema.
    """
    spark = warehouse.spark
    required_models = {
        name
        for selected in select
        for name in (*MODEL_DEPENDENCIES[selected], selected)
    }
    if "stg_orders" in required_models:
        _validate_timezone(spark, source_zone)
        orders = _resolve_source_identifier(warehouse, orders)
    if "stg_customers" in required_models:
        customers = _resolve_source_identifier(warehouse, customers)
    views = models.build_view_definitions(
        orders, customers, warehouse.schema, source_zone
    )
    built, statuses, errors = {}, {}, []
    builders: dict[str, Callable[[], DataFrame]] = {
        "stg_orders": lambda: models.stg_orders(
            spark.table(orders), source_zone, strict
        ),
        "stg_customers": lambda: models.stg_customers(spark.table(customers), strict),
        "int_orders_clean": lambda: models.int_orders_clean(built["stg_orders"]),
        "int_orders_join_customers": lambda: models.int_orders_join_customers(
            built["stg_orders"], built["stg_customers"]
        ),
        "fact_orders": lambda: models.fact_orders(built["int_orders_clean"]),
        "fact_orders_geography": lambda: _build_geography_fact(
            built["stg_orders"], built["stg_customers"]
        ),
    }

    def publish_model(name: str) -> DataFrame:
        df = builders[name]()
        if name in FACT_TABLES:
            df = warehouse.publish(name, df)
        else:
            warehouse.replace_view(name, views[name])
        df.createOrReplaceTempView(name)
        return df

    for name in [name for name in MODEL_DEPENDENCIES if name in required_models]:
        if not built.keys() >= set(MODEL_DEPENDENCIES[name]):
            statuses[name] = "skipped"
            continue
        try:
            built[name], statuses[name] = publish_model(name), "built"
        except (JobError, PySparkException, Py4JJavaError) as error:
            log.error("Model %s failed: %s", name, error)
            statuses[name] = "failed"
            errors.append(error)
    if errors:
        summary = ", ".join(
            f"{name} {status}" for name, status in statuses.items() if status != "built"
        )
        raise BuildError(f"The build is incomplete: {summary}.", statuses) from errors[
            0
        ]
    return built


def refresh_facts(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild the two fact tables from the existing view definitions and return their row counts."""
    facts = {
        "fact_orders": models.fact_orders(warehouse.read("int_orders_clean")),
        "fact_orders_geography": _build_geography_fact(
            warehouse.read("stg_orders"), warehouse.read("stg_customers")
        ),
    }
    return {name: warehouse.table(name).replace(df) for name, df in facts.items()}


def append_to_sources(
    deliveries: DataFrame | str,
    warehouse: Warehouse,
    batch: int,
    feed: Feed = SHOP_FEED,
) -> None:
    """Write the declared columns of the current order and customer files to the two source tables as one batch.

    Malformed records are quarantined under the same batch ID. The views reflect the new rows immediately.
    """
    with feed.only(*SOURCE_TABLES).opened(warehouse.spark, deliveries) as files:
        quarantine = warehouse.batch_table(shop_files.QUARANTINE_TABLE)
        set_aside(
            shop_files.get_malformed_records(files),
            partial(quarantine.write, batch=batch),
            quarantine.name,
        )
        for name in SOURCE_TABLES:
            warehouse.batch_table(name).write(
                shop_files.parse_table_records(files, name, TABLE_COLUMNS[name]), batch
            )


def build_report(built_models: dict[str, DataFrame]) -> DataFrame:
    """Return ``model_name``, ``materialized`` and ``row_count`` for each built view and table."""
    return union_all(
        df.agg(
            F.lit(name).alias("model_name"),
            F.lit("table" if name in FACT_TABLES else "view").alias("materialized"),
            F.count("*").alias("row_count"),
        )
        for name, df in built_models.items()
    )


def run_model_tests(warehouse: Warehouse, store_failures: bool = False) -> DataFrame:
    """Test the geography fact table and return the report. Raise ``DataTestError`` if an error-severity test fails.

    With ``store_failures``, failing rows are first written to an audit table for inspection.
    """
    fact = warehouse.table("fact_orders_geography").read()
    tests = models.geography_tests()
    if store_failures:
        warehouse.table(TEST_FAILURES_TABLE).replace(
            data_tests.get_failing_rows(fact, tests)
        )
    return data_tests.enforce(fact, tests)


def files_to_facts(
    deliveries: DataFrame | str,
    warehouse: Warehouse,
    source_zone: str | None = "UTC",
    feed: Feed = SHOP_FEED,
    strict: bool = False,
) -> PipelineResult:
    """Load the delivered orders and customers, build the models from them and test the geography fact.

    An empty source fails the pipeline before any table is overwritten. With ``strict``, so does a malformed record or
    an unparseable timestamp or zip prefix.
    """
    feed = feed.only(*SOURCE_TABLES)
    with feed.opened(warehouse.spark, deliveries) as files:
        tables = shop_files.parse_tables(files, feed, declared_columns=TABLE_COLUMNS)
        if strict:
            raise_if_malformed(shop_files.get_malformed_records(files))
            models.stg_orders(tables["SHOP_ORDERS"], strict=True)
            models.stg_customers(tables["SHOP_CUSTOMERS"], strict=True)
        rows_loaded = shop_files.replace_tables_and_quarantine(tables, files, warehouse)
    built = build_models(warehouse, *SOURCE_TABLES, source_zone)
    return PipelineResult(
        rows_loaded, run_model_tests(warehouse), built["fact_orders_geography"]
    )
