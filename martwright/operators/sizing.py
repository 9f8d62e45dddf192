"""Tune query plans to the size of their input. These helpers affect execution only, never the results."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright import scratch

MEGABYTE = 1024 * 1024

_TARGET_TASK_BYTES = 32 * MEGABYTE
_UNKNOWN_SIZE_BYTES = 2**63 - 1


def _sum_leaf_bytes(plan) -> int:
    leaves = plan.collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total on-disk size of a DataFrame's sources. A source of unknown size is treated as very large."""
    query_execution = rows._jdf.queryExecution()
    size = _sum_leaf_bytes(query_execution.analyzed())
    # Spark only reports the size of a partitioned table after partition pruning.
    return (
        size
        if size < _UNKNOWN_SIZE_BYTES
        else _sum_leaf_bytes(query_execution.optimizedPlan())
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    setting = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)(\w?)", setting.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's broadcast threshold."""
    return estimate_input_bytes(rows) <= _get_broadcast_threshold(rows)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's output size estimate fits the broadcast threshold. A join of small inputs may not."""
    return int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_broadcast_threshold(rows)


def materialize_for_join(summary: DataFrame) -> DataFrame:
    """Materialize a summary of a large input so that Spark knows its actual size when planning a join.

    If it is under the broadcast threshold, the other side is not shuffled. Otherwise, Spark uses a shuffle join.
    """
    return summary if is_small(summary) else scratch.save(summary)


def repartition_small_input(
    rows: DataFrame, key: str, min_task_bytes: int = MEGABYTE // 2
) -> DataFrame:
    """Repartition an input with too few splits across all cores before costly parsing. Large inputs are unchanged."""
    if rows.isStreaming:
        return rows
    size = estimate_input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size // min_task_bytes)
    return (
        rows.repartition(num_partitions, key)
        if num_partitions > 1 and size < cores * _TARGET_TASK_BYTES
        else rows
    )


def repartition_by_size(
    rows: DataFrame, key: Sequence[str], task_bytes: int
) -> DataFrame:
    """Repartition by ``key``, with one partition per ``task_bytes`` of input and at least one per core.

    Adaptive query execution never gives an aggregation more tasks than the session's shuffle partitions, so without
    this the data per task grows with the input. Sources of unknown size fall back to that setting.
    """
    size = estimate_input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(max(cores, size // task_bytes), *key)
        if size < _UNKNOWN_SIZE_BYTES
        else rows.repartition(*key)
    )


def with_columns_once(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Add expensive columns, given as Columns or SQL expressions, evaluating each only once per row.

    Spark normally inlines a column's expression into every filter that references it. The single-row generator used
    here acts as an optimization barrier.
    """
    values = [
        F.expr(value) if isinstance(value, str) else value for value in columns.values()
    ]
    return rows.select("*", F.inline(F.array(F.struct(*values))).alias(*columns))
