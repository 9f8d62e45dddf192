"""Tests for the physical plan properties that determine whether the models scale."""

import pytest

from martwright.plans import customers, models
from martwright.plans.source_audits import TABLE_KEYS
from martwright.queries import audits, inputs, marts, weather


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_geography_fact_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, plan_of
):
    plan = plan_of(models.fact_orders_geography(inputs.read_purchases(spark, data_dir)))
    assert "In(order_status, [approved,delivered,shipped])" in plan
    assert "order_approved_at" not in plan and "customer_zip_code_prefix" not in plan


def test_deduplication_and_order_aggregation_share_one_shuffle(
    spark, data_dir, plan_of
):
    assert (
        plan_of(audits.order_payment_reconciliation(spark, data_dir)).count(
            ") Exchange"
        )
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_order_is_preaggregated_before_final_shuffle(
    spark, awkward_dir, plan_of
):
    assert (
        plan_of(audits.order_payment_reconciliation(spark, awkward_dir)).count(
            ") Exchange"
        )
        == 2
    )


def test_key_tests_shuffle_each_table_once(spark, data_dir, plan_of):
    assert plan_of(audits.source_key_tests(spark, data_dir)).count(
        "hashpartitioning"
    ) == len(TABLE_KEYS)


def test_address_history_shuffles_by_customer_once(spark, data_dir, plan_of):
    plan = plan_of(
        customers.build_address_history(*inputs.read_model_sources(spark, data_dir))
    )
    assert (
        plan.count("hashpartitioning(customer_unique_id") == 1
        and plan.count(") Sort\n") == 1
    )


def test_each_weather_response_is_parsed_once(spark, data_dir, plan_of):
    assert (
        plan_of(weather.weather_daily_summary(spark, data_dir)).count("parseJson") == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.fact_reconciliation,
        marts.customer_cohort_retention,
        marts.delivery_performance,
        marts.fact_geography_rollup,
        marts.freight_by_distance,
        marts.rolling_active_customers,
        marts.seller_scorecard,
        marts.top_cities_per_state,
        weather.orders_with_weather,
    ],
)
def test_plan_avoids_cross_joins_single_partition_shuffles_and_python_udfs(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoop", "SinglePartition", "EvalPython")
        if node in plan
    ]
