"""Column name normalization, type conversion and missing value imputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.errors import EmptyInputError, MissingColumnError, UnreadableValueError
from martwright.functions.names import column, identifier
from martwright.operators.joins import skew_join
from martwright.operators.sizing import materialize_for_join


def upper_case_columns(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(name.upper() for name in rows.columns))


def select_by_name(
    rows: DataFrame, columns: Sequence[str], source: str = "The input"
) -> DataFrame:
    """Select columns by case-insensitive name, returning them in the requested order and case."""
    source_cols = {name.upper(): name for name in reversed(rows.columns)}
    if missing := [name for name in columns if name.upper() not in source_cols]:
        raise MissingColumnError(f"{source} lacks the columns {', '.join(missing)}.")
    return rows.selectExpr(
        *(
            f"{identifier(source_cols[name.upper()])} AS {identifier(name)}"
            for name in columns
        )
    )


def require_rows(rows: DataFrame, source: str) -> DataFrame:
    """Raise ``EmptyInputError`` if the input is empty. Reads at most one row."""
    if rows.isEmpty():
        raise EmptyInputError(f"{source} has no rows.")
    return rows


def find_unreadable_values(
    rows: DataFrame, conversions: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``column_name`` and ``raw_value`` for each non-null value that converts to null."""
    rejects = [
        F.when(value.isNull(), column(name).cast("string")).alias(name)
        for name, value in conversions.items()
    ]
    unpivoted = rows.select(*keep, *rejects).unpivot(
        list(keep), None, "column_name", "raw_value"
    )
    return unpivoted.where(F.isnotnull("raw_value"))


def convert_columns(
    rows: DataFrame, conversions: Mapping[str, Column], strict: bool = False
) -> DataFrame:
    """Convert columns in place. Unparseable values become null or, if ``strict``, fail the job before it writes."""
    if strict and (reject := find_unreadable_values(rows, conversions).first()):
        raise UnreadableValueError(
            f"Column {reject.column_name} holds the unreadable value {reject.raw_value!r}."
        )
    return rows.withColumns(dict(conversions))


def fill_with_mean(
    rows: DataFrame, columns: Sequence[str], within: str | None = None
) -> DataFrame:
    """Impute nulls in numeric columns with the mean of their non-null values.

    If ``within`` names a grouping column, use the group mean, falling back to the global mean when the group key is
    null or the group has only null values. Float columns stay float; others are cast to double.
    """
    types = {
        name: "float" if dict(rows.dtypes)[name] == "float" else "double"
        for name in columns
    }
    means = F.struct(
        *(F.avg(column(name)).cast(types[name]).alias(name) for name in columns)
    )
    fallbacks = [rows.select(means).scalar()]
    df = rows
    if within:
        group_means = materialize_for_join(
            rows.groupBy(within).agg(means.alias("_group_means"))
        )
        df = skew_join(rows, group_means, within, "left")
        fallbacks.insert(0, F.col("_group_means"))
    imputed = {
        name: F.coalesce(
            column(name).cast(types[name]), *(mean[name] for mean in fallbacks)
        )
        for name in columns
    }
    return df.withColumns(imputed).select(*map(column, rows.columns))
