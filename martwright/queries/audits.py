"""Data quality audits of the loaded marketplace tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.profiling import profile_columns
from martwright.plans import geography, sales, source_audits
from martwright.queries.inputs import read_model_sources
from martwright.sources.tables import read_table, read_tables


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return dict(zip(names, read_tables(spark, data_dir, *names)))


def staging_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source values that fail to cast in staging.

    A strict build fails on the first one; this lists them all so that they can be fixed together.
    """
    return source_audits.find_cast_failures(*read_model_sources(spark, data_dir))


def source_key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table for null, duplicate and conflicting keys.

    The load does not enforce key constraints, but the models join on these keys.
    """
    return source_audits.run_key_tests(
        _read_tables_by_name(spark, data_dir, *source_audits.TABLE_KEYS)
    )


def source_relationship_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each foreign key relationship for rows that a join would drop or duplicate.

    An inner join silently drops orphan rows and fans out on duplicate parent keys.
    """
    return source_audits.run_relationship_tests(
        _read_tables_by_name(spark, data_dir, *source_audits.TABLE_KEYS)
    )


def source_value_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with unknown statuses, negative amounts, or out-of-range scores, weights and coordinates.

    The marts silently skip or sum such values, so this check is where an increase should be caught.
    """
    return source_audits.run_value_tests(
        _read_tables_by_name(
            spark, data_dir, *source_audits.TABLE_KEYS, "shop_geolocation"
        )
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each orders and customers column: nulls, blanks, distinct values, lengths and most frequent value.

    Comparing profiles across loads reveals columns that have become empty or dominated by a placeholder.
    """
    tables = _read_tables_by_name(spark, data_dir, "shop_orders", "shop_customers")
    return profile_columns(spark, tables).drop("row_count", "total_chars")


def order_timeline_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose timestamps are out of sequence or inconsistent with their status.

    These produce negative or null durations downstream, so the result should be empty.
    """
    return source_audits.find_timeline_failures(
        read_table(spark, data_dir, "shop_orders")
    )


def timezone_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases that shift to another date or year depending on the assumed source time zone.

    Source timestamps are timezone-naive, so the yearly facts depend on the time zone passed to the build.
    """
    return source_audits.count_timezone_shifts(
        read_table(spark, data_dir, "shop_orders")
    )


def frequent_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: customers, sellers and products with a disproportionate share of rows.

    These are often shared accounts or placeholders, which distort counts and cause join skew.
    """
    return source_audits.find_frequent_join_keys(
        *read_tables(spark, data_dir, "shop_orders", "shop_order_items")
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order counts between the two fact tables.

    The geography fact drops orders with no matching customer and counts an order once per customer location.
    """
    return geography.reconcile_facts(*read_model_sources(spark, data_dir))


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total against its payments.

    A spike in orders without payments or items usually means that one of the two files was incomplete.
    """
    return sales.reconcile_payments(
        *read_tables(spark, data_dir, "shop_order_items", "shop_order_payments")
    )
