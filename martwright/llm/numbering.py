"""Assign global row numbers in a given sort order, avoiding the single-task bottleneck of an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright import scratch

# ``monotonically_increasing_id`` stores the row number within a partition in its low bits and the partition id above.
_ROW_BITS = 33


def stored_order() -> Column:
    """Return a sort key that restores the order in which Spark wrote the rows; scans read the largest files first.

    Rows not read from a file keep their partition order. The values differ between scans, so materialize them.
    """
    path = F.input_file_name()
    fields = (
        F.length(path),
        path,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    return F.struct(
        *(
            field.alias(name)
            for field, name in zip(fields, ("path_length", "path", "block", "row"))
        )
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add ``index_col``, a consecutive zero-based row index sorted by ``order_by``. Ties are ordered arbitrarily.

    The rows are range-sorted and materialized, so the indexes survive executor loss, and only one count per partition
    is collected. The source partition id is added to the sort key so that many ties do not skew a single partition.
    """
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    saved_df = scratch.save(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_serial", _ROW_BITS).cast("int")
    row_counts = dict(saved_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    partition_offset = F.from_json(F.lit(str(list(offsets))), "array<long>")[
        partition_id
    ]
    return saved_df.withColumn(
        index_col, partition_offset + F.col("_serial") % 2**_ROW_BITS
    ).drop("_serial")
