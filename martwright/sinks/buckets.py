"""Parquet directories bucketed and sorted by a key, so that joins and aggregations on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so each call registers a temporary external table. Dropping the
table leaves the files in place, and any later session can read the directory again.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martwright import filesystem
from martwright.functions.names import identifier, string_literal


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    df: DataFrame,
    folder: str,
    key: str,
    num_buckets: int,
    may_have_hot_keys: bool = False,
) -> None:
    """Write one sorted file per bucket to a new directory, or several if a skewed bucket is split across tasks."""
    spark = df.sparkSession
    partitioned_df = (
        df.hint("rebalance", num_buckets, key)
        if may_have_hot_keys
        else df.repartition(num_buckets, key)
    )
    writer = partitioned_df.write.bucketBy(num_buckets, key).sortBy(key)
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=filesystem.qualify_path(spark, folder)
        )


def read_buckets(
    spark: SparkSession,
    parent_dir: str,
    subdirs: Sequence[str],
    schema_ddl: str,
    key: str,
    num_buckets: int,
) -> DataFrame:
    """Read subdirectories of ``parent_dir`` written by ``write_buckets`` with the same key and bucket count.

    Uses a single scan with one task per bucket. Do not ``union`` bucketed scans instead: Spark 4.1 plans as if the
    union preserved bucket partitioning, but execution does not, so aggregations and joins return incorrect results.
    """
    path_glob = f"{filesystem.qualify_path(spark, parent_dir)}/{{{','.join(subdirs)}}}"
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({identifier(key)}) SORTED BY ({identifier(key)}) INTO {num_buckets} BUCKETS "
            f"LOCATION {string_literal(path_glob)}"
        )
        return spark.table(table_name)
