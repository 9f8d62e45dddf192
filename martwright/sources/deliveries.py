"""Delivered files as rows: ``file_id``, ``folder``, ``base_name``, ``arrived_at`` and ``content``.

Each row is one file arrival. A path (folder and name) may be redelivered; arrivals are ordered by time, then by ID.
Deduplication uses only the metadata columns to avoid shuffling file contents. Arrivals listed from a folder hold the
file location instead of ``content``, and the file is not opened until it is split.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import scratch
from martwright.functions.encoding import LATIN_1
from martwright.functions.text import relabel
from martwright.operators.sizing import (
    MEGABYTE,
    estimate_input_bytes,
    materialize_for_join,
    repartition_small_input,
)
from martwright.sources.csv_content import split_files
from martwright.sources.large_csv import read_parts
from martwright.sources.listing import list_files

ARRIVAL_ORDER = ("arrived_at", "file_id")

_ALWAYS_WORTH_A_FILTER = 2_000
_MOST_IDS_IN_A_FILTER = 100_000
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 2 * MEGABYTE,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    "parquet.enable.dictionary": False,
}


def read_delivery_folder(
    spark: SparkSession, root: str, exclude: str | None = None
) -> DataFrame:
    """List the files under ``root`` as arrivals, skipping relative paths that contain a match for regex ``exclude``.

    ``folder`` is relative to the root, and ``.`` for the root itself.
    """
    return list_files(spark, root, exclude=exclude).select(
        F.xxhash64("relative_path", "modified_at").alias("file_id"),
        F.coalesce(
            F.regexp_substr("relative_path", F.lit("(?s).*(?=/)")), F.lit(".")
        ).alias("folder"),
        F.substring_index("relative_path", "/", -1).alias("base_name"),
        F.col("modified_at").alias("arrived_at"),
        "store",
        "relative_path",
        "length",
    )


def has_content_column(df: DataFrame) -> bool:
    return "content" in df.columns


def as_arrivals(spark: SparkSession, deliveries: DataFrame | str) -> DataFrame:
    """Return an arrivals DataFrame for a job input, which is either such a DataFrame or a folder path."""
    return (
        read_delivery_folder(spark, deliveries)
        if isinstance(deliveries, str)
        else deliveries
    )


def file_path() -> Column:
    return F.concat_ws("/", "folder", "base_name")


def filter_by_file_ids(df: DataFrame, file_ids_df: DataFrame) -> DataFrame:
    """Filter arrivals to the given file IDs.

    For a folder listing, only the matching files are opened, however many there are. For a table with ``content``, a
    short ID list is pushed down to the scan as a predicate. A join is used when the cost of planning that predicate
    would outweigh the I/O it could save.
    """
    if not has_content_column(df):
        return df.join(file_ids_df, "file_id", "left_semi")
    max_ids = min(
        _ALWAYS_WORTH_A_FILTER + estimate_input_bytes(df) // MEGABYTE,
        _MOST_IDS_IN_A_FILTER,
    )
    file_ids_df = materialize_for_join(file_ids_df.select("file_id"))
    ids = [str(row.file_id) for row in file_ids_df.limit(max_ids + 1).collect()]
    if len(ids) > max_ids:
        return df.join(file_ids_df, "file_id", "left_semi")
    return df.where(f"file_id IN ({', '.join(ids)})" if ids else "false")


def _get_duplicate_arrival_ids(
    df: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    retained_ids_df = df.groupBy(file_path()).agg(
        agg_func(F.struct(*ARRIVAL_ORDER))["file_id"].alias("file_id")
    )
    return df.select("file_id").join(retained_ids_df, "file_id", "left_anti")


def get_latest_files(df: DataFrame) -> DataFrame:
    """Return the latest arrival for each path."""
    # Anti-join on the duplicates: most paths arrive once, so that set is smaller and more likely to be broadcast.
    return df.join(
        materialize_for_join(_get_duplicate_arrival_ids(df, F.max)),
        "file_id",
        "left_anti",
    )


def get_redelivery_ids(df: DataFrame) -> DataFrame:
    """Return the ``file_id`` of every arrival except the first for each path."""
    return _get_duplicate_arrival_ids(df, F.min)


def materialize_split_files(
    files: DataFrame, scratch_space: scratch.Scratch
) -> DataFrame:
    """Materialize split files partitioned by table, so they are decoded once and each scan reads only its partition.

    Small row groups let scans spread the chunks of a very large file across tasks without a shuffle.
    """
    return scratch_space.save(files, "table_name", **_SMALL_ROW_GROUPS)


def stem_table_name(base_name: Column) -> Column:
    """Derive the table name from the uppercased stem of a ``.csv`` filename. Return null for other files."""
    return F.when(
        base_name.endswith(".csv"), F.upper(F.regexp_replace(base_name, r"\.csv\z", ""))
    )


@dataclass(frozen=True)
class Feed:
    """The CSV files a load ingests, mapped by exact filename to their target tables. Other files are ignored.

    For tables in ``known_columns``, a file whose first line contains none of the known columns is treated as
    headerless and entirely malformed. This prevents data values from becoming column names.
    """

    files: Mapping[str, str]
    charset: str = LATIN_1
    known_columns: Mapping[str, Sequence[str]] | None = None

    @property
    def tables(self) -> list[str]:
        return list(dict.fromkeys(self.files.values()))

    def only(self, *tables: str) -> "Feed":
        return replace(
            self,
            files={
                name: table for name, table in self.files.items() if table in tables
            },
        )

    def table_of(self, base_name: Column) -> Column:
        """Return the target table for a filename, or null if the file is not in the feed."""
        return relabel(base_name, self.files)

    def listed(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("base_name").isin(list(self.files)))

    def split(self, df: DataFrame) -> DataFrame:
        """Split each arrival into a header and chunks of record lines, adding ``path`` and ``table_name``."""
        table = self.table_of(F.col("base_name"))
        table_columns = {
            name: list(map(str.upper, columns))
            for name, columns in (self.known_columns or {}).items()
        }
        contents_df = (
            repartition_small_input(df, "file_id")
            if has_content_column(df)
            else read_parts(df)
        )
        chunks_df = split_files(
            contents_df,
            self.charset,
            relabel(table, table_columns) if table_columns else None,
        )
        return chunks_df.withColumns({"path": file_path(), "table_name": table})

    def split_current(self, df: DataFrame) -> DataFrame:
        """Split the latest arrival for each path in the feed."""
        return self.split(get_latest_files(self.listed(df)))

    @contextmanager
    def opened(
        self, spark: SparkSession, deliveries: DataFrame | str
    ) -> Iterator[DataFrame]:
        """Yield the latest files, split and materialized in scratch space that is cleaned up on exit."""
        with scratch.job(spark) as scratch_space:
            yield materialize_split_files(
                self.split_current(as_arrivals(spark, deliveries)), scratch_space
            )
