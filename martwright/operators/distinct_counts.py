"""Exact distinct counts for rollups and rolling windows, where summing finer-grained counts would double-count ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_members(
    df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Return the distinct ids per group, as ``measure`` (an index into ``measures``) and ``member``.

    ``measures`` maps the name of each count to the id column that it counts. Null ids are retained so that groups with
    only null ids are not dropped. The shuffle key includes both group and id, which spreads large groups across tasks.
    """
    structs = [
        F.struct(F.lit(index).alias("measure"), F.col(id_col).alias("member"))
        for index, id_col in enumerate(measures.values())
    ]
    return df.select(*group_cols, F.inline(F.array(*structs))).distinct()


def member_counts(measures: Mapping[str, str]) -> list[Column]:
    """Return one aggregate expression per measure that counts its non-null ids in the output of ``group_members``."""
    return [
        F.count(F.when(F.col("measure") == index, F.col("member"))).alias(name)
        for index, name in enumerate(measures)
    ]


def counts_by_first_appearance(
    df: DataFrame, levels: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute distinct counts at the finest grain, split by ``new_from`` so they can be rolled up to any level.

    The groups containing each id are sorted by ``levels``. ``new_from`` is the length of the shortest prefix of
    ``levels`` that distinguishes a group from the id's previous group, or 0 for its first. Summing the rows with
    ``new_from <= n`` by the first n levels counts every id once. An id has at most one row per group, so even a hot
    key's window partition is no larger than the result.
    """
    previous_group = F.lag(F.struct(*levels)).over(
        Window.partitionBy("measure", "member").orderBy(*levels)
    )
    new_from = F.when(F.isnull("_previous"), 0)
    for depth, level in enumerate(levels, start=1):
        new_from = new_from.when(
            ~F.col(level).eqNullSafe(F.col("_previous")[level]), depth
        )
    members = group_members(df, levels, measures).withColumn(
        "_previous", previous_group
    )
    return members.groupBy(*levels, new_from.alias("new_from")).agg(
        *member_counts(measures)
    )


def rollup_distinct(
    df: DataFrame, levels: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute distinct counts for every prefix of ``levels``, with the prefix length as ``depth``.

    The grand total is returned even for empty input. A plain ``rollup`` shuffles each id once per level; this shuffles
    it twice and rolls up only the counts.
    """
    base_counts = counts_by_first_appearance(df, levels, measures)
    depth = F.col("depth")
    depths = F.explode(F.sequence("new_from", F.lit(len(levels))))
    group_cols = [
        F.when(depth > index, F.col(level)).alias(level)
        for index, level in enumerate(levels)
    ]
    counts_by_depth = base_counts.withColumn("depth", depths).select(
        depth, *group_cols, *measures
    )
    zero_total = df.sparkSession.range(0, 1, 1, 1).select(
        *(F.lit(0).alias(name) for name in ("depth", *measures))
    )
    return (
        counts_by_depth.unionByName(zero_total, allowMissingColumns=True)
        .groupBy(depth, *levels)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def daily_and_rolling_distinct(
    df: DataFrame,
    group: str,
    day: str,
    measures: Mapping[str, str],
    rolling: str,
    days: int,
    output: str,
) -> DataFrame:
    """Compute daily distinct counts, plus a rolling distinct count of the measure ``rolling`` as ``output``.

    The window covers the current day and the preceding ``days - 1``. Instead of replicating each id to every window
    that contains it, emit +1 on the day it enters the window and -1 on the day it leaves, then take a running sum.
    """
    rolling_id = F.when(
        F.col("measure") == list(measures).index(rolling), F.col("member")
    )
    visits = (
        group_members(df, [group, day], measures)
        .groupBy(group, day, rolling_id.alias("_id"))
        .agg(*member_counts(measures))
        .withColumn(
            "_last_visit",
            F.lag(day).over(Window.partitionBy(group, "_id").orderBy(day)),
        )
    )
    increment = F.isnotnull("_id").cast("int")
    events = {
        "visit": (F.col(day), F.lit(0)),
        "enter": (F.greatest(day, F.date_add("_last_visit", days)), increment),
        "leave": (F.date_add(day, days), -increment),
    }
    structs = [
        F.struct(
            F.lit(event_type == "visit").alias("_is_visit"),
            date.alias(day),
            delta.alias("_change"),
        )
        for event_type, (date, delta) in events.items()
    ]
    daily_counts = [
        F.sum(F.when(F.col("_is_visit"), F.col(name))).alias(name) for name in measures
    ]
    return (
        visits.select(group, *measures, F.inline(F.array(*structs)))
        .groupBy(group, day)
        .agg(F.sum("_change").alias("_change"), *daily_counts)
        .withColumn(
            output, F.sum("_change").over(Window.partitionBy(group).orderBy(day))
        )
        .where(F.isnotnull(rolling))
        .drop("_change")
    )
