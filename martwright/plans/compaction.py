"""Compact the small files that repeated appends create in the loaded tables into fewer files of bounded size."""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F

from martwright.plans import shop_files
from martwright.plans.shop_tables import SHOP_FEED
from martwright.session import run_concurrently
from martwright.sinks.warehouse import BATCH_COLUMN, BatchTable, Warehouse
from martwright.sources.deliveries import Feed

# Leave headroom in each file so that uneven partitions do not overflow into tiny extra files.
_TARGET_FILL_RATIO = 0.9


class FileLayout(NamedTuple):
    rows: int
    files: int
    largest_file_rows: int


def layout_of(table: BatchTable) -> FileLayout:
    """Return a table's total row count, number of non-empty files and maximum rows per file."""
    counts = table.read().groupBy("_metadata.file_path").count()
    return FileLayout(
        *counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*"), F.zeroifnull(F.max("count"))
        ).first()
    )


def compact_tables(
    warehouse: Warehouse,
    feed: Feed = SHOP_FEED,
    rows_per_file: int = shop_files.CHUNK_ROWS,
) -> dict[str, FileLayout]:
    """Compact each batch table whose files are too large or under half full on average. Return the original layouts.

    Compaction reserves a run ID in the ledger before writing, so no load can overwrite its batch. It records no file
    paths in the ledger, so later loads are unaffected.
    """
    spark = warehouse.spark
    tables = {
        name: table
        for name in feed.tables
        if isinstance(table := warehouse.find(name), BatchTable)
    }
    run_id = shop_files.prepare_next_run(warehouse, feed)
    layouts = run_concurrently(
        spark,
        {
            name: partial(layout_of, table)
            for name, table in tables.items()
            if table.exists()
        },
    )
    rewrites = {
        name: partial(
            tables[name].compact,
            run_id,
            math.ceil(num_rows / (rows_per_file * _TARGET_FILL_RATIO)),
            rows_per_file,
        )
        for name, (num_rows, num_files, largest_file_rows) in layouts.items()
        if num_files > math.ceil(2 * num_rows / rows_per_file)
        or largest_file_rows > rows_per_file
    }
    if rewrites:
        warehouse.batch_table(shop_files.LEDGER_TABLE).write(
            shop_files.read_ledger(warehouse).drop(BATCH_COLUMN).limit(0), run_id
        )
        run_concurrently(spark, rewrites)
    return layouts
