"""Exact medians for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import null_safe_join


def _filter_median_rows(counts: DataFrame, window: Window, offset: Column) -> DataFrame:
    """Keep the rows of a frequency table whose cumulative count range covers a median position of their group."""
    ranked = counts.withColumn(
        "_before", offset + F.sum("_rows").over(window) - F.col("_rows")
    )
    start = F.col("_before")
    end = F.col("_before") + F.col("_rows")
    return ranked.where(F.col("row_count").between(2 * start, 2 * end)).drop("_rows")


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    bucket_width: float,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each group's ``row_count``, the ``median`` of a non-null column, and any ``sums`` in the same pass.

    Spark's ``median`` holds a whole group in one task's memory. This instead locates each median with a histogram of
    ``bucket_width`` buckets, then sorts only the distinct values in the one or two buckets that contain it.
    """
    sums = sums or {}
    window = Window.partitionBy(*keys)
    bucketed = df.withColumn("_bucket", F.floor(F.col(value) / bucket_width))
    histogram = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(
            F.count("*").alias("_rows"),
            *(F.sum(expr).alias(name) for name, expr in sums.items())
        )
        .withColumns(
            {
                "row_count": F.sum("_rows").over(window),
                **{name: F.sum(name).over(window) for name in sums},
            }
        )
    )
    median_buckets = _filter_median_rows(histogram, window.orderBy("_bucket"), F.lit(0))
    candidates = null_safe_join(
        bucketed.select(*keys, "_bucket", value), median_buckets, [*keys, "_bucket"]
    )
    counts = candidates.groupBy(candidates.columns).agg(F.count("*").alias("_rows"))
    median_values = _filter_median_rows(
        counts, Window.partitionBy(*keys, "_bucket").orderBy(value), F.col("_before")
    )
    return median_values.groupBy(*keys, "row_count", *sums).agg(
        F.avg(value).alias("median")
    )
