"""Data profiling for loaded tables: column statistics, key violations, referential integrity and hot keys."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.names import identifier, string_literal
from martwright.functions.numbers import PLAIN_NUMBER
from martwright.operators.joins import split_off_hot_keys
from martwright.operators.picking import most_frequent
from martwright.operators.sizing import MEGABYTE, repartition_by_size, is_small
from martwright.session import create_report_df

_COLUMN_KEY = ("table_name", "column_name")
_VALUE_KEY = ("column_id", "value")
# On-disk input size per counting task. Compressed text expands to dozens of times its size in memory.
_COUNTING_TASK_BYTES = 4 * MEGABYTE
_SKETCH_MERGERS = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _sum_or_zero_sql(expression: str, where: str = "true") -> str:
    """Build SQL for a sum that returns 0 instead of null when no rows match."""
    return f"coalesce(sum({expression}) FILTER (WHERE {where}), 0)"


def _alias_expressions(**expressions: str) -> list[Column]:
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def _count_values_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for column_id, column in zip(map(int, batch.schema.names), batch.columns):
            values, counts = column.value_counts().flatten()
            yield pa.record_batch(
                [pa.repeat(column_id, len(values)), values, counts],
                [*_VALUE_KEY, "weight"],
            )


def _unpivot_with_weights(
    rows: DataFrame, column_ids: Sequence[int], by_batch: bool
) -> DataFrame:
    """Unpivot to ``column_id``, ``value`` and ``weight``. ``by_batch`` pre-aggregates equal values per Arrow batch."""
    strings = rows.toDF(*map(str, column_ids)).selectExpr(
        *(f"string(`{n}`) AS `{n}`" for n in column_ids)
    )
    if by_batch:
        return strings.mapInArrow(
            _count_values_per_batch, "column_id bigint, value string, weight bigint"
        )
    return strings.unpivot([], None, *_VALUE_KEY).selectExpr(
        "bigint(column_id) AS column_id", "value", "1 AS weight"
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every column of string-typed tables, with one scan and value count per table.

    IDs and timestamps have high cardinality, so for large tables the number of tasks scales with input size. Values
    are first pre-aggregated per batch, which uses little memory and keeps frequent values from causing skew.
    """
    column_keys = [
        (table, name) for table, rows in tables.items() for name in rows.columns
    ]
    ids = {key: column_id for column_id, key in enumerate(column_keys)}
    columns = create_report_df(
        spark,
        [(*key, column_id) for key, column_id in ids.items()],
        "table_name string, column_name string, column_id long",
    )
    is_large = not all(map(is_small, tables.values()))
    # Add a zero-weight row per column so that the columns of empty tables still appear in the result.
    dfs = [columns.selectExpr("column_id", "string(NULL) AS value", "0 AS weight")]
    for table, rows in tables.items():
        dfs.append(
            _unpivot_with_weights(
                rows, [ids[table, name] for name in rows.columns], by_batch=is_large
            )
        )
    cells = union_all(dfs)
    if is_large:
        cells = repartition_by_size(cells, _VALUE_KEY, _COUNTING_TASK_BYTES)
    value_counts = cells.groupBy(*_VALUE_KEY).agg(
        *_alias_expressions(rows="sum(weight)")
    )
    statistics = value_counts.groupBy("column_id").agg(
        *_alias_expressions(
            row_count=_sum_or_zero_sql("rows"),
            null_count=_sum_or_zero_sql("rows", "value IS NULL"),
            blank_count=_sum_or_zero_sql("rows", "trim(value) = ''"),
            distinct_count="count(value)",
            total_chars=_sum_or_zero_sql("rows * length(value)"),
            max_length="bigint(max(length(value)))",
        ),
        most_frequent(F.expr("nvl2(value, rows, NULL)"), "value")["value"].alias(
            "top_value"
        ),
        *_alias_expressions(top_count="max(nvl2(value, rows, 0))"),
    )
    return F.broadcast(columns).join(statistics, "column_id").drop("column_id")


def infer_types(cells: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all non-null values of each column.

    ``cells`` has ``table_name``, ``column_name`` and ``value``. ``leading_zero_count`` is the number of values, such
    as zip codes, that would lose leading zeros in a numeric type.
    """
    type_index = f"CASE WHEN value NOT RLIKE r'{PLAIN_NUMBER}' THEN 2 WHEN contains(value, '.') THEN 1 ELSE 0 END"
    return cells.groupBy(*_COLUMN_KEY).agg(
        *_alias_expressions(
            inferred_type=f"array('bigint', 'double', 'string')[max({type_index})]",
            leading_zero_count=r"count_if(startswith(value, '0') AND value RLIKE r'\A0[0-9]+\z')",
        )
    )


def _count_keys_by_sorting(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count total ``rows`` and distinct ``versions`` per key in one shuffle, using the ranks of its last row."""
    other_columns = [identifier(name) for name in rows.columns if name not in key]
    window = Window.partitionBy(*key).orderBy(*(other_columns or key))
    ranked = rows.select(
        *key,
        F.row_number().over(window).alias("rows"),
        F.dense_rank().over(window).alias("versions"),
        F.lead(F.lit(False), default=True).over(window).alias("_is_last"),
    )
    return ranked.where("_is_last").drop("_is_last")


def _count_keys_by_grouping(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count ``rows`` and ``versions`` per key with a two-stage aggregation, which avoids skew but shuffles twice."""
    versions = rows.groupBy(*map(identifier, rows.columns)).agg(
        *_alias_expressions(_copies="count(*)")
    )
    return versions.groupBy(*key).agg(
        *_alias_expressions(rows="sum(_copies)", versions="count(*)")
    )


def count_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a single row counting a table's duplicate rows and its null, duplicate and conflicting keys."""
    regular_rows, hot_rows = split_off_hot_keys(rows, *key)
    key_counts = _count_keys_by_sorting(regular_rows, key)
    if hot_rows is not None:
        key_counts = key_counts.unionByName(_count_keys_by_grouping(hot_rows, key))
    is_null = " OR ".join(f"{identifier(name)} IS NULL" for name in key)
    return key_counts.selectExpr(
        f"{_sum_or_zero_sql('rows')} AS row_count",
        f"{_sum_or_zero_sql('rows - versions')} AS copied_rows",
        f"{_sum_or_zero_sql('rows', is_null)} AS null_key_rows",
        f"count_if(NOT ({is_null}) AND rows > 1) AS repeated_keys",
        f"count_if(NOT ({is_null}) AND versions > 1) AS conflicting_keys",
    )


def count_foreign_key_violations(
    children: Mapping[str, DataFrame], parent: DataFrame, key: str
) -> DataFrame:
    """Count the rows of each child table that a join with the parent would drop or fan out.

    No join is executed: rows are counted per key across all tables in one shuffle, and the counts are multiplied.
    """
    sides = [parent, *children.values()]
    tagged = [
        rows.selectExpr(f"{identifier(key)} AS id", f"{side} AS side")
        for side, rows in enumerate(sides)
    ]
    count_exprs = [
        F.expr(f"count_if(side = {side}) AS rows_{side}") for side in range(len(sides))
    ]
    counts = union_all(tagged).groupBy("id").agg(*count_exprs)
    reports = [
        f"""struct({string_literal(name)} AS child_table,
                   {string_literal(key)} AS column_name,
                   {_sum_or_zero_sql(f"rows_{side}")} AS child_rows,
                   {_sum_or_zero_sql(f"rows_{side}", "id IS NULL")} AS null_rows,
                   {_sum_or_zero_sql(f"rows_{side}", "id IS NOT NULL AND rows_0 = 0")} AS orphan_rows,
                   {_sum_or_zero_sql(f"rows_{side}", "id IS NOT NULL AND rows_0 > 1")} AS multiplied_rows,
                   {_sum_or_zero_sql(f"rows_{side} * rows_0", "id IS NOT NULL")} AS joined_rows)"""
        for side, name in enumerate(children, start=1)
    ]
    return counts.selectExpr(f"array({', '.join(reports)}) AS reports").selectExpr(
        "inline(reports)"
    )


def find_frequent_values(
    rows: DataFrame, name: str, min_fraction: float = 0.01
) -> DataFrame:
    """Return ``key_value`` and ``approx_rows`` for values in at least ``min_fraction`` of a column's non-null rows.

    Each task keeps a fixed-size frequent-items sketch, so no keys are shuffled. The error is under a quarter of
    ``min_fraction``: every value that meets the threshold is reported, and none below half the threshold is.
    """
    sketch_size = round(20 / min_fraction)
    top_k = round(2 / min_fraction)
    sketches = (
        rows.where(F.isnotnull(name))
        .select(
            F.col(name).alias("value"),
            (F.spark_partition_id() % _SKETCH_MERGERS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {sketch_size})").alias("sketch"),
        )
    )
    merged = sketches.groupBy(F.lit(name).alias("column_name")).agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
    )
    return (
        merged.select(
            "column_name",
            "rows",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .where(F.col("count") >= 0.75 * min_fraction * F.col("rows"))
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("approx_rows"),
        )
    )
