"""Exact quantile buckets, such as quintiles, without sorting all rows in a single task."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGES_PER_DOUBLING = 64


def with_quantile_buckets(
    df: DataFrame, measures: Mapping[str, Column], num_buckets: int
) -> DataFrame:
    """Add a bucket column per numeric measure: 1 + floor(``num_buckets`` * fraction of rows with a smaller value).

    Ties share a bucket. Cumulative counts are computed within narrow value ranges, and only the bucket boundaries are
    collected to the driver. Measures must not be null. ``df`` is read more than once, so materialize it first.
    """
    value = F.col("value")
    preceding = (Window.unboundedPreceding, -1)
    counts = (
        df.select(*(measure.alias(name) for name, measure in measures.items()))
        .unpivot([], None, "measure", "value")
        .groupBy("measure", value)
        .count()
        .withColumn(
            "range",
            F.floor(F.signum(value) * F.log2(1 + F.abs(value)) * _RANGES_PER_DOUBLING),
        )
    )
    measure_window = Window.partitionBy("measure")
    ranges = (
        counts.groupBy("measure", "range")
        .agg(F.sum("count").alias("size"))
        .select(
            "measure",
            "range",
            F.zeroifnull(
                F.sum("size").over(
                    measure_window.orderBy("range").rowsBetween(*preceding)
                )
            ).alias("start"),
            F.sum("size").over(measure_window).alias("total"),
        )
    )
    running_count = F.col("start") + F.sum("count").over(
        Window.partitionBy("measure", "range").orderBy(value)
    )
    steps = f"{num_buckets} * up_to DIV total - {num_buckets} * (up_to - count) DIV total AS steps"
    boundaries = (
        counts.join(ranges, ["measure", "range"])
        .withColumn("up_to", running_count)
        .selectExpr("measure", "value", steps)
    )
    bucket_increments = defaultdict(list)
    for name, upper_bound, steps in boundaries.where("steps > 0").collect():
        bucket_increments[name].append(
            (measures[name] > upper_bound).cast("int") * steps
        )
    return df.withColumns(
        {name: sum(bucket_increments[name], F.lit(1)) for name in measures}
    )
