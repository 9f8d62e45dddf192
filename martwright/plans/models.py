"""The marketplace's core models: two staging models, two intermediate models and two facts.

Each is a lazy transformation of its upstream models, so Spark optimises a single plan from scan to fact: the status
filter is pushed down to the scan, and timestamp columns that a fact does not use are never parsed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.names import identifier, string_literal
from martwright.functions.numbers import zip_prefix_sql
from martwright.functions.times import convert_zone_sql, parse_time_sql
from martwright.operators.cleaning import convert_columns, select_by_name
from martwright.operators.data_tests import WARN, DataTest, non_negative, not_null
from martwright.operators.joins import skew_join
from martwright.plans.shop_tables import (
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    ORDER_TIMESTAMP_COLUMNS,
)

SHOP_TIMEZONE = "America/Sao_Paulo"
# Order statuses that count as confirmed.
CONFIRMED_STATUSES = ("shipped", "approved", "delivered")

CUSTOMER_ZIP = "customer_zip_code_prefix"
BUYER_COLUMNS = ("customer_unique_id", "customer_city", "customer_state")
GEOGRAPHY_GROUP_COLUMNS = (
    "order_purchase_year",
    "order_status",
    "customer_state",
    "customer_city",
)
# ``cnt_distinct_customer`` counts unique buyers in the geography fact, but customer records in the orders fact.
GEOGRAPHY_COUNTS = {
    "cnt_distinct_order": "order_id",
    "cnt_distinct_customer": "customer_unique_id",
}

# Staging and intermediate logic is defined as SQL so that the DataFrame functions and the stored views can share it.
_ZIP_CONVERSIONS = {CUSTOMER_ZIP: zip_prefix_sql(CUSTOMER_ZIP)}
_CONFIRMED_ORDER_FILTER = (
    f"order_status IN ({', '.join(map(string_literal, CONFIRMED_STATUSES))})"
)
_PURCHASE_EXPRS = (
    "order_id",
    "customer_id",
    "order_status",
    "date(order_purchase_timestamp) AS order_purchase_date",
)


def _timestamp_conversions(source_zone: str | None) -> dict[str, str]:
    return {
        name: convert_zone_sql(parse_time_sql(name), source_zone, SHOP_TIMEZONE)
        for name in ORDER_TIMESTAMP_COLUMNS
    }


def _stage_source(
    source: DataFrame, conversions: Mapping[str, str], strict: bool
) -> DataFrame:
    return convert_columns(
        source, {name: F.expr(sql) for name, sql in conversions.items()}, strict
    )


def stg_orders(
    orders: DataFrame, source_zone: str | None = "UTC", strict: bool = False
) -> DataFrame:
    """Stage every order row, parsing its five timestamps and converting them from ``source_zone`` to the shop time zone."""
    return _stage_source(
        select_by_name(orders, ORDER_COLUMNS, "The orders source"),
        _timestamp_conversions(source_zone),
        strict,
    )


def stg_customers(customers: DataFrame, strict: bool = False) -> DataFrame:
    """Stage every customer row, parsing the zip prefix as an integer."""
    return _stage_source(
        select_by_name(customers, CUSTOMER_COLUMNS, "The customers source"),
        _ZIP_CONVERSIONS,
        strict,
    )


def int_orders_clean(staged_orders: DataFrame) -> DataFrame:
    """Filter staged orders to those with a confirmed status."""
    return staged_orders.where(_CONFIRMED_ORDER_FILTER)


def int_orders_join_customers(
    staged_orders: DataFrame, staged_customers: DataFrame
) -> DataFrame:
    """Join each confirmed order, with its purchase date, to every matching customer row.

    A shared account can hold a large fraction of all orders, so hot customer keys are salted; see ``skew_join``.
    """
    orders = int_orders_clean(staged_orders).selectExpr(*_PURCHASE_EXPRS)
    buyers = staged_customers.select("customer_id", *BUYER_COLUMNS)
    joined = skew_join(orders, buyers, "customer_id", keys_from=staged_orders)
    return joined.select(*orders.columns, *BUYER_COLUMNS)


def build_view_definitions(
    orders_table: str, customers_table: str, schema: str, source_zone: str | None
) -> dict[str, str]:
    """Return SQL defining the four models above as views in ``schema``. Source tables are given as SQL identifiers."""

    def build_staging_sql(
        source: str, columns: Sequence[str], conversions: Mapping[str, str]
    ) -> str:
        select_exprs = (f"{conversions.get(name, name)} AS {name}" for name in columns)
        return f"SELECT {', '.join(select_exprs)} FROM {source}"

    staged_orders, staged_customers = (
        f"{identifier(schema)}.`stg_{name}`" for name in ("orders", "customers")
    )
    return {
        "stg_orders": build_staging_sql(
            orders_table, ORDER_COLUMNS, _timestamp_conversions(source_zone)
        ),
        "stg_customers": build_staging_sql(
            customers_table, CUSTOMER_COLUMNS, _ZIP_CONVERSIONS
        ),
        "int_orders_clean": f"SELECT * FROM {staged_orders} WHERE {_CONFIRMED_ORDER_FILTER}",
        "int_orders_join_customers": f"""
            SELECT {", ".join([*_PURCHASE_EXPRS, *BUYER_COLUMNS])}
            FROM {staged_orders} JOIN {staged_customers} USING (customer_id)
            WHERE {_CONFIRMED_ORDER_FILTER}
        """,
    }


def deduplicate_buyers(customers: DataFrame) -> DataFrame:
    """Deduplicate the customer columns used by the facts. Duplicates would fan out the join without changing any count."""
    return customers.select("customer_id", *BUYER_COLUMNS).distinct()


def join_buyer_columns(
    orders: DataFrame,
    customers: DataFrame,
    *columns: str | Column,
    source: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join each order to its customer's distinct values of ``columns``, then drop ``customer_id``.

    Hot keys are detected on the raw orders ``source``, which requires scanning only one column and no parsing.
    """
    buyer_attributes = customers.select("customer_id", *columns).distinct()
    return skew_join(
        orders, buyer_attributes, "customer_id", how, keys_from=source
    ).drop("customer_id")


def build_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build ``int_orders_join_customers`` directly from the two sources, for models unaffected by duplicate rows."""
    return int_orders_join_customers(
        stg_orders(orders), deduplicate_buyers(stg_customers(customers))
    )


def purchase_year(date_column: str = "order_purchase_date") -> Column:
    return F.year(date_column).cast("bigint").alias("order_purchase_year")


def fact_orders(clean_orders: DataFrame) -> DataFrame:
    """Count distinct orders and customer records per purchase year and status."""
    return clean_orders.groupBy(
        purchase_year("order_purchase_timestamp"), "order_status"
    ).agg(
        F.count_distinct("order_id").alias("cnt_distinct_order"),
        F.count_distinct("customer_id").alias("cnt_distinct_customer"),
    )


def fact_orders_geography(orders_with_customers: DataFrame) -> DataFrame:
    """Count distinct orders and buyers per purchase year, status, state and city."""
    counts = [
        F.count_distinct(source).alias(name)
        for name, source in GEOGRAPHY_COUNTS.items()
    ]
    return (
        orders_with_customers.select("*", purchase_year())
        .groupBy(*GEOGRAPHY_GROUP_COLUMNS)
        .agg(*counts)
    )


def sort_geography_fact(fact: DataFrame) -> DataFrame:
    """Sort the fact for presentation. Stored tables do not preserve row order, so apply this after reading."""
    return fact.orderBy(*map(F.asc_nulls_last, GEOGRAPHY_GROUP_COLUMNS))


def geography_tests() -> list[DataTest]:
    """Return data tests that warn on nulls in grouping columns and fail the run on negative counts."""
    return [
        *(not_null(name, WARN) for name in GEOGRAPHY_GROUP_COLUMNS),
        *map(non_negative, GEOGRAPHY_COUNTS),
    ]
