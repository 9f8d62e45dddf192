"""Select one row per key. Partial aggregation reduces a hot key to one row per task before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(df.columns)


def nulls_last(*names: str) -> list[Column]:
    """Return the fields for a struct that holds the named columns and sorts by them ascending, with nulls last."""
    return [
        field
        for name in names
        for field in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]


def most_frequent(count: Column, *value_columns: str) -> Column:
    """Aggregate a frequency table to a struct of the values with the highest count, taking the smallest on a tie.

    Rows with a null count are ignored.
    """
    return F.min(
        F.when(count.isNotNull(), F.struct((-count).alias("_rarity"), *value_columns))
    )
