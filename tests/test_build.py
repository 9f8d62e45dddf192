from itertools import product

import pytest
from pyspark.sql import functions as F

from martwright.errors import (
    BuildError,
    DataTestError,
    EmptyInputError,
    JobError,
    MissingInputError,
    UnreadableValueError,
)
from martwright.plans import build, shop_files, strict_publish
from martwright.queries import models
from martwright.sinks.warehouse import Warehouse
from tests import made_up
from tests.comparison import assert_rows, collect_rows

ORDERS = [
    ("o1", "c1", "delivered", "2018-01-01 00:30:00"),
    ("o2", "c2", "delivered", "2017-06-01 12:00:00"),
    ("o2", "c2", "delivered", "2017-06-01 12:00:00"),
    ("o3", "unknown", "shipped", None),
    ("o4", "c1", "canceled", "2018-05-01 12:00:00"),
]
CUSTOMERS = [
    ("c1", "p1", "04120", "tarvel", None),
    ("c2", "p1", "4120", "tarvel", None),
]


def load_sources(warehouse, orders=(), customers=()) -> None:
    for name, rows in {
        "shop_orders": [*ORDERS, *orders],
        "shop_customers": [*CUSTOMERS, *customers],
    }.items():
        shop_files.replace_table(
            made_up.table(warehouse.spark, name, rows), warehouse, name.upper()
        )


def test_models_are_queryable_by_qualified_and_unqualified_name(spark, warehouse):
    load_sources(warehouse)
    built_models = build.build_models(warehouse, strict=True)
    assert [df.count() for df in built_models.values()] == [5, 2, 4, 3, 2, 1]
    assert_rows(
        spark.table("fact_orders"), [(2017, "delivered", 2, 2), (None, "shipped", 1, 1)]
    )
    assert_rows(
        spark.table("fact_orders_geography"),
        [(2017, "delivered", None, "tarvel", 2, 1)],
    )
    for name, df in built_models.items():
        stored_df = spark.table(f"{warehouse.schema}.{name}")
        assert stored_df.dtypes == df.dtypes
        assert_rows(stored_df, collect_rows(df))


def test_persistent_views_reflect_reloaded_source(spark, warehouse):
    load_sources(warehouse)
    build.build_models(
        warehouse,
        f"{warehouse.schema}.SHOP_ORDERS",
        "not_needed",
        select=["int_orders_clean"],
    )
    load_sources(warehouse, orders=[("o5", "c1", "approved")])
    assert spark.table(f"{warehouse.schema}.int_orders_clean").count() == 5


def test_builds_selected_model_and_dependencies_with_source_time_zone(warehouse):
    load_sources(warehouse)
    built_models = build.build_models(
        warehouse, source_zone="America/Sao_Paulo", select=["fact_orders"]
    )
    assert list(built_models) == ["stg_orders", "int_orders_clean", "fact_orders"]
    assert_rows(
        built_models["fact_orders"].dropna(),
        [(2017, "delivered", 1, 1), (2018, "delivered", 1, 1)],
    )


def test_model_failure_skips_only_downstream_models_and_rerun_builds_them(warehouse):
    load_sources(warehouse, customers=[("c3", "p3", "no zip")])
    with pytest.raises(BuildError) as exc_info:
        build.build_models(warehouse, strict=True)
    unbuilt = {
        name: outcome
        for name, outcome in exc_info.value.outcomes.items()
        if outcome != "built"
    }
    assert unbuilt == {
        "stg_customers": "failed",
        "int_orders_join_customers": "skipped",
        "fact_orders_geography": "skipped",
    }
    assert (
        warehouse.table("fact_orders").exists()
        and not warehouse.table("fact_orders_geography").exists()
    )
    assert list(build.build_models(warehouse)) == list(build.MODEL_DEPENDENCIES)
    assert warehouse.read("fact_orders").count() == 2


def test_strict_build_fails_on_any_unparseable_timestamp(warehouse):
    load_sources(warehouse, orders=[("o5", "c1", "canceled", None, "soon")])
    with pytest.raises(BuildError, match="stg_orders failed") as exc_info:
        build.build_models(warehouse, strict=True)
    assert "order_approved_at holds the unreadable value 'soon'" in str(
        exc_info.value.__cause__
    )


@pytest.mark.parametrize("name", ["SHOP_ORDERS", "default.absent", "/no/such.parquet"])
def test_build_fails_on_missing_source(warehouse, name):
    with pytest.raises(MissingInputError):
        build.build_models(warehouse, name, select=["fact_orders"])


def test_build_fails_on_unknown_time_zone_before_replacing_views(spark, warehouse):
    with pytest.raises(JobError, match="Mars/Base is not a time zone"):
        build.build_models(warehouse, source_zone="Mars/Base")
    assert not spark.catalog.tableExists(f"{warehouse.schema}.stg_orders")


def test_run_passes_on_warnings_and_fails_on_errors_after_all_data_tests(warehouse):
    load_sources(warehouse)
    fact_df = build.build_models(warehouse, select=["fact_orders_geography"])[
        "fact_orders_geography"
    ]
    warning = ("not_null_customer_state", "warn", 1, "warn")
    assert_rows(build.run_model_tests(warehouse).where("status != 'pass'"), [warning])

    warehouse.publish(
        "fact_orders_geography", fact_df.withColumn("cnt_distinct_order", F.lit(-1))
    )
    with pytest.raises(
        DataTestError, match="cnt_distinct_order_non_negative"
    ) as exc_info:
        build.run_model_tests(warehouse, store_failures=True)
    error = ("cnt_distinct_order_non_negative", "error", 1, "fail")
    assert exc_info.value.report.count() == 6
    assert_rows(exc_info.value.report.where("status != 'pass'"), [warning, error])
    assert_rows(
        warehouse.read(build.TEST_FAILURES_TABLE).select("test_name"),
        [warning[:1], error[:1]],
    )


def test_data_test_on_missing_column_fails_without_blocking_others(spark, warehouse):
    warehouse.publish(
        "fact_orders_geography", spark.sql("SELECT -1 AS cnt_distinct_order")
    )
    with pytest.raises(DataTestError) as exc_info:
        build.run_model_tests(warehouse, store_failures=True)
    assert_rows(
        exc_info.value.report.select("failures", "status"),
        [(1, "fail"), *[(None, "fail")] * 5],
    )
    assert warehouse.read(build.TEST_FAILURES_TABLE).count() == 1


def test_pipeline_fails_before_build_on_empty_source(warehouse, tmp_path):
    folder = made_up.write_files(tmp_path, {"shop_orders_dataset.csv": "order_id\no1"})
    with pytest.raises(EmptyInputError, match="SHOP_CUSTOMERS"):
        build.files_to_facts(folder, warehouse)
    assert (
        not warehouse.table("SHOP_ORDERS").exists()
        and not warehouse.table("fact_orders").exists()
    )


def test_geography_fact_is_sorted_by_grouping_keys_with_nulls_last(spark, tmp_path):
    years = (2017, 2018, None)
    states = ("AA", "BB", None)
    cities = ("Zor", "alv", None)
    groups = list(product(years, ("approved", "shipped"), states, cities))
    timestamps = {year: year and f"{year}-06-01 12:00:00" for year in years}
    orders = [
        ("o", f"{state}{city}", status, timestamps[year])
        for year, status, state, city in groups
    ]
    customers = [
        (f"{state}{city}", "p", None, city, state)
        for state, city in product(states, cities)
    ]
    for name, rows in {
        "shop_orders": orders[::-1],
        "shop_customers": customers[::-1],
    }.items():
        made_up.write_table(tmp_path / f"{name}.parquet", name, rows)
    assert [
        row[:4] for row in models.fact_orders_geography(spark, str(tmp_path)).collect()
    ] == groups


def test_reopened_warehouse_has_all_models_and_views_read_its_own_sources(
    spark, warehouse
):
    load_sources(warehouse)
    build.build_models(warehouse)
    reopened = Warehouse.reopen(
        spark.newSession(), warehouse.location, f"{warehouse.schema}_later"
    )
    assert [
        reopened.spark.table(f"{reopened.schema}.{name}").count()
        for name in build.MODEL_DEPENDENCIES
    ] == [5, 2, 4, 3, 2, 1]
    load_sources(reopened, orders=[("o5", "c1", "approved")])
    assert build.refresh_facts(reopened) == {
        "fact_orders": 3,
        "fact_orders_geography": 2,
    }


def make_source_files(
    folder: str,
    order: str = "o1,c1,shipped,2018-06-01 12:00:00",
    customer: str = "c1,04120",
) -> dict:
    return {
        f"{folder}/shop_orders_dataset.csv": f"order_id,customer_id,order_status,order_approved_at\n{order}",
        f"{folder}/shop_customers_dataset.csv": f"customer_id,customer_zip_code_prefix\n{customer}",
    }


@pytest.mark.parametrize(
    "fault",
    [
        {"order": "o1,,,\ncut"},
        {"order": "o1,c1,canceled,soon"},
        {"customer": "c1,none"},
    ],
)
def test_strict_pipeline_fails_before_replacing_any_table(warehouse, tmp_path, fault):
    with pytest.raises(UnreadableValueError):
        build.files_to_facts(
            made_up.write_files(tmp_path, make_source_files(".", **fault)),
            warehouse,
            strict=True,
        )
    assert warehouse.stored_names() == []


def test_invalid_deliveries_are_reported_and_excluded_or_fail_the_run(
    warehouse, tmp_path
):
    files = (
        make_source_files("good")
        | make_source_files("zip", customer="c1,none")
        | make_source_files("both", "o2,c1,shipped,soon", "c0,1\nc1")
    )
    folder = made_up.write_files(tmp_path, files)
    outcomes_df, test_report_df = strict_publish.publish_valid_deliveries(
        folder, warehouse
    )
    assert_rows(
        outcomes_df,
        [
            ("good", "published", 0, 0, 1, 1, 1),
            ("zip", "bad_zip", 0, 1, 0, 0, 0),
            ("both", "malformed_record", 1, 0, 0, 0, 0),
        ],
    )
    assert_rows(
        warehouse.read(strict_publish.FAULTS_TABLE).select("raw_value"),
        [("none",), ("soon",), ("c1",)],
    )
    assert test_report_df.count() == 6
    made_up.write_files(tmp_path, make_source_files("new"))
    with pytest.raises(DataTestError):
        strict_publish.publish_valid_deliveries(folder, warehouse, stop_on_fault=True)
    assert warehouse.read("SHOP_ORDERS").count() == 1
