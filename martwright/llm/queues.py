"""Compute exclusive running totals per group, with rows in a deterministic pseudorandom order.

A window partitioned only by group would send a hot key to a single task. Instead, rows are ordered by a hash and each
group is split into hash ranges: one window runs within each range, and a second runs over the range totals. The number
of ranges scales with the number of shuffle partitions and does not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright import scratch


class GroupQueues:
    """Running totals of ``rows`` by the ``group`` column, which must not be null. Scans the rows once on construction.

    ``amount`` is the value to sum. ``key_cols`` and ``seed`` determine the order; rows with the same key are adjacent
    and sorted by ascending amount.
    """

    def __init__(
        self,
        rows: DataFrame,
        group: str,
        amount: Column,
        key_cols: Sequence[Column],
        seed: int = 0,
    ):
        range_bits = (
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
            + 1
        )
        self._group = group
        self._rows = rows.withColumns(
            {"_amount": amount.cast("long"), "_lot": F.xxhash64(F.lit(seed), *key_cols)}
        )
        self._rows = self._rows.withColumn(
            "_range", F.shiftright("_lot", 64 - range_bits)
        )
        self._ranges = scratch.save(
            self._rows.groupBy(group, "_range").agg(F.sum("_amount").alias("total"))
        )

    def totals(self) -> DataFrame:
        """Return the ``total`` of each group."""
        return self._ranges.groupBy(self._group).agg(F.sum("total").alias("total"))

    def with_total_before(self, output_col: str) -> DataFrame:
        """Add ``output_col``, the running total within each group, excluding the current row."""
        frame = (Window.unboundedPreceding, -1)
        preceding_ranges = (
            Window.partitionBy(self._group).orderBy("_range").rowsBetween(*frame)
        )
        preceding_rows = (
            Window.partitionBy(self._group, "_range")
            .orderBy("_lot", "_amount")
            .rowsBetween(*frame)
        )
        range_offsets = self._ranges.select(
            self._group, "_range", F.sum("total").over(preceding_ranges).alias("_start")
        )
        running_total = F.zeroifnull("_start") + F.zeroifnull(
            F.sum("_amount").over(preceding_rows)
        )
        result = self._rows.join(range_offsets, [self._group, "_range"]).withColumn(
            output_col, running_total
        )
        return result.drop("_amount", "_lot", "_range", "_start")
