"""Row-level data quality tests, each defined by a failure condition."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.errors import DataTestError
from martwright.session import create_report_df

log = logging.getLogger(__name__)

WARN = "warn"
ERROR = "error"

_REPORT_COLUMNS = "test_name string, severity string, failures bigint, status string"


@dataclass(frozen=True, eq=False)
class DataTest:
    """A row fails the test if ``fails`` is true for it. Failures of severity ``error`` fail the run."""

    name: str
    fails: Column
    severity: str = ERROR


def not_null(name: str, severity: str = ERROR) -> DataTest:
    return DataTest(f"not_null_{name}", F.col(name).isNull(), severity)


def non_negative(name: str, severity: str = ERROR) -> DataTest:
    return DataTest(f"{name}_non_negative", F.col(name) < 0, severity)


def accepted_values(name: str, values: Sequence, severity: str = ERROR) -> DataTest:
    """Test that a column contains only the given values. Nulls pass; use ``not_null`` to reject them."""
    return DataTest(f"accepted_values_{name}", ~F.col(name).isin(*values), severity)


def in_range(
    name: str, min_value: float, max_value: float, severity: str = ERROR
) -> DataTest:
    return DataTest(
        f"{name}_in_range", ~F.col(name).between(min_value, max_value), severity
    )


def _test_metadata_columns(test: DataTest) -> list[Column]:
    return [F.lit(test.name).alias("test_name"), F.lit(test.severity).alias("severity")]


def _is_applicable(df: DataFrame, test: DataTest) -> bool:
    try:
        df.where(test.fails)
    except AnalysisException as error:
        log.error("Test %s cannot be evaluated: %s", test.name, error.getMessage())
        return False
    return True


def _failure_count(df: DataFrame, test: DataTest) -> Column:
    return (
        F.count_if(test.fails)
        if _is_applicable(df, test)
        else F.lit(None).cast("bigint")
    )


def evaluate(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return ``test_name``, ``severity``, ``failures`` and ``status`` for every test, computed in a single scan.

    A test that cannot be resolved against the schema, such as one on a missing column, fails with a null count. The
    other tests still run.
    """
    results = [
        F.struct(
            *_test_metadata_columns(test), _failure_count(df, test).alias("failures")
        )
        for test in tests
    ]
    failures = F.col("failures")
    status = (
        F.when(failures == 0, "pass")
        .when((failures > 0) & (F.col("severity") == WARN), "warn")
        .otherwise("fail")
    )
    return (
        df.agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .withColumn("status", status)
    )


def enforce(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Run all tests, log each result and return the report; raise ``DataTestError`` if any has status ``fail``."""
    results = evaluate(df, tests).collect()
    for result in results:
        level = logging.INFO if result.status == "pass" else logging.WARNING
        log.log(
            level,
            "Test %s: %s (%s failing rows)",
            result.test_name,
            result.status,
            result.failures,
        )
    report = create_report_df(df.sparkSession, results, _REPORT_COLUMNS)
    if failed := [result.test_name for result in results if result.status == "fail"]:
        raise DataTestError(f"Data tests failed: {', '.join(failed)}.", report)
    return report


def get_failing_rows(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return each row once per test it fails, with ``test_name`` and ``severity`` prepended, in a single scan."""
    conditions = [
        test.fails if _is_applicable(df, test) else F.lit(False) for test in tests
    ]
    failures = F.array(
        *(
            F.when(fails, F.struct(*_test_metadata_columns(test)))
            for fails, test in zip(conditions, tests)
        )
    )
    return df.select(F.inline(failures), "*").where(F.isnotnull("test_name"))
