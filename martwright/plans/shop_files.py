"""Load the marketplace's delivered CSV files into one table per file type.

There are two idempotent load modes: a full refresh from the current files (``replace_tables``), and an incremental
append of files not yet recorded in the ledger (``append_new_files``). In both, files are decoded and split into lines
once, into scratch storage partitioned by table, and each table is written from its own partition. Values are loaded
as strings and cast in staging, unless ``replace_with_inferred_types`` is used.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright import scratch
from martwright.errors import EmptyInputError
from martwright.functions.names import column
from martwright.functions.times import from_unix_seconds
from martwright.operators.cleaning import upper_case_columns
from martwright.operators.picking import get_max_row_per_key
from martwright.operators.profiling import infer_types
from martwright.plans.shop_tables import SHOP_FEED
from martwright.session import create_report_df, run_concurrently
from martwright.sinks.quarantine import set_aside
from martwright.sinks.warehouse import BATCH_COLUMN, BatchTable, Warehouse
from martwright.sources import csv_content
from martwright.sources.deliveries import (
    ARRIVAL_ORDER,
    Feed,
    as_arrivals,
    file_path,
    get_redelivery_ids,
    filter_by_file_ids,
    materialize_split_files,
)

log = logging.getLogger(__name__)

CHUNK_ROWS = 50_000

LEDGER_TABLE = "LOADED_FILES"
QUARANTINE_TABLE = "MALFORMED_RECORDS"
SOURCE_FILE_COLUMN = "_SOURCE_FILE"

_LEDGER_SCHEMA = f"FILE_NAME string, LOAD_TIMESTAMP timestamp_ntz, FILE_ID bigint, {BATCH_COLUMN} bigint"
_TYPE_REPORT_SCHEMA = """
    table_name string, column_name string, inferred_type string, file_count bigint, leading_zero_count bigint
"""


def _get_non_empty_files(files: DataFrame) -> DataFrame:
    return csv_content.first_chunk_per_file(files).where("has_records")


def _collect_header_columns(files: DataFrame) -> dict[str, dict[str, int]]:
    """Return ``{table: {column: file count}}`` for non-empty tables, with columns ordered by mean header position."""
    column_stats = (
        _get_non_empty_files(files)
        .select(
            "table_name",
            F.posexplode(F.array_distinct("header")).alias("position", "column_name"),
        )
        .groupBy("table_name", "column_name")
        .agg(F.avg("position").alias("position"), F.count("*").alias("files"))
        .orderBy("table_name", "position", "column_name")
        .collect()
    )
    columns_by_table: dict[str, dict[str, int]] = {}
    for row in column_stats:
        columns_by_table.setdefault(row.table_name, {})[row.column_name] = row.files
    return columns_by_table


def parse_table_records(
    files: DataFrame, table: str, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the well-formed records in one table's partition of the split files."""
    return csv_content.records(files.where(F.col("table_name") == table), columns, keep)


def get_malformed_records(files: DataFrame) -> DataFrame:
    """Return each malformed record in the split files with its source file, position and failure reason."""
    return csv_content.malformed_records(files, ["table_name", "path", "file_id"])


def replace_table(
    rows: DataFrame, warehouse: Warehouse, table: str, rows_per_file: int = CHUNK_ROWS
) -> int:
    """Create or replace a table with upper-case column names and bounded file sizes, and return its row count."""
    return warehouse.table(table).replace(upper_case_columns(rows), rows_per_file)


def _report_empty_tables(
    feed: Feed, non_empty_tables: Collection[str], skip_empty: bool
) -> None:
    if empty_tables := ", ".join(
        table for table in feed.tables if table not in non_empty_tables
    ):
        if not skip_empty:
            raise EmptyInputError(
                f"The files for {empty_tables} are missing or have no records."
            )
        log.warning(
            "Skipping %s: the files are missing or have no records", empty_tables
        )


def parse_tables(
    files: DataFrame,
    feed: Feed,
    skip_empty: bool = False,
    declared_columns: Mapping[str, Sequence[str]] | None = None,
    keep: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Parse materialized split files into one DataFrame per table, with the ``keep`` columns first.

    See ``replace_tables`` for how columns and empty tables are handled.
    """
    columns_by_table = _collect_header_columns(files)
    tables = {}
    _report_empty_tables(feed, columns_by_table, skip_empty)
    for table, columns in columns_by_table.items():
        declared_names = map(str.upper, (declared_columns or {}).get(table, ()))
        tables[table] = parse_table_records(
            files, table, list(dict.fromkeys([*declared_names, *columns])), keep
        )
    return tables


def replace_tables_and_quarantine(
    tables: Mapping[str, DataFrame],
    files: DataFrame,
    warehouse: Warehouse,
    rows_per_file: int = CHUNK_ROWS,
) -> dict[str, int]:
    """Overwrite the tables and the quarantine table of malformed records, and return the row count per table."""
    quarantine = warehouse.table(QUARANTINE_TABLE)
    write_tasks = {
        table: partial(replace_table, df, warehouse, table, rows_per_file)
        for table, df in tables.items()
    }
    write_tasks[QUARANTINE_TABLE] = partial(
        set_aside, get_malformed_records(files), quarantine.replace, quarantine.name
    )
    row_counts = run_concurrently(warehouse.spark, write_tasks)
    return {table: row_counts[table] for table in tables}


def replace_tables(
    deliveries: DataFrame | str,
    warehouse: Warehouse,
    feed: Feed = SHOP_FEED,
    skip_empty: bool = False,
    declared_columns: Mapping[str, Sequence[str]] | None = None,
    rows_per_file: int = CHUNK_ROWS,
) -> dict[str, int]:
    """Overwrite each table with the records from its current files and return the row count per table.

    A table's schema is any ``declared_columns`` followed by the union of its files' columns. If any table has no
    records, nothing is written and ``EmptyInputError`` is raised; with ``skip_empty``, that table is left unchanged
    instead. Malformed records are quarantined in ``MALFORMED_RECORDS``.
    """
    with feed.opened(warehouse.spark, deliveries) as files:
        return replace_tables_and_quarantine(
            parse_tables(files, feed, skip_empty, declared_columns),
            files,
            warehouse,
            rows_per_file,
        )


def replace_with_inferred_types(
    deliveries: DataFrame | str,
    warehouse: Warehouse,
    feed: Feed = SHOP_FEED,
    skip_empty: bool = False,
    rows_per_file: int = CHUNK_ROWS,
) -> DataFrame:
    """Overwrite tables like ``replace_tables``, inferring each column's type from all its values across all files.

    Returns a report of each column's type, its file count and the number of values that lose leading zeros as numbers.
    """
    with feed.opened(warehouse.spark, deliveries) as files:
        columns_by_table = _collect_header_columns(files)
        _report_empty_tables(feed, columns_by_table, skip_empty)
        cells = csv_content.parse_record_cells(files, ["table_name"]).select(
            "table_name", F.inline_outer("cells")
        )
        inferred_types = {
            (table, name): (data_type, leading_zero_count)
            for table, name, data_type, leading_zero_count in infer_types(
                cells
            ).collect()
        }
        tables, report_rows = {}, []
        for table, columns in columns_by_table.items():
            cast_exprs = []
            for name, file_count in columns.items():
                data_type, leading_zero_count = inferred_types.get(
                    (table, name), ("string", 0)
                )
                cast_exprs.append(column(name).cast(data_type))
                report_rows.append(
                    (table, name, data_type, file_count, leading_zero_count)
                )
            tables[table] = parse_table_records(files, table, list(columns)).select(
                cast_exprs
            )
        replace_tables_and_quarantine(tables, files, warehouse, rows_per_file)
    return create_report_df(warehouse.spark, report_rows, _TYPE_REPORT_SCHEMA)


def import_ledger(loaded_files: DataFrame, warehouse: Warehouse) -> None:
    """Seed the ledger with another loader's ``file_name`` and ``load_timestamp`` entries, as run 0."""
    entries = loaded_files.select(
        "file_name", "load_timestamp", F.lit(None).cast("bigint").alias("file_id")
    )
    warehouse.batch_table(LEDGER_TABLE).write(upper_case_columns(entries), batch=0)


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the ledger entries of all completed runs, or an empty DataFrame if there are none."""
    ledger = warehouse.batch_table(LEDGER_TABLE)
    if (last_run_id := ledger.last_batch()) is None:
        return create_report_df(warehouse.spark, [], _LEDGER_SCHEMA)
    return ledger.read().where(F.col(BATCH_COLUMN) <= last_run_id)


def _exclude_loaded_keys(
    df: DataFrame, table: BatchTable, run_id: int, source_key: str, target_key: str
) -> DataFrame:
    """Anti-join ``df`` against the keys loaded into ``table`` before ``run_id``."""
    if not table.exists():
        return df
    return df.join(
        table.read()
        .where(F.col(BATCH_COLUMN) < run_id)
        .select(F.col(target_key).alias(source_key)),
        source_key,
        "left_anti",
    )


def _append_run(
    files: DataFrame, warehouse: Warehouse, run_id: int, rows_per_file: int
) -> dict[str, int]:
    columns_by_table = _collect_header_columns(files)
    quarantine = warehouse.batch_table(QUARANTINE_TABLE)
    # A file with only malformed records is never recorded in the ledger, so avoid quarantining it again on every run.
    malformed_df = _exclude_loaded_keys(
        get_malformed_records(files), quarantine, run_id, "file_id", "file_id"
    )
    if not columns_by_table and malformed_df.isEmpty():
        return {}
    write_tasks = {
        QUARANTINE_TABLE: partial(
            set_aside,
            malformed_df,
            partial(quarantine.write, batch=run_id),
            quarantine.name,
        )
    }
    for table, columns in columns_by_table.items():
        df = parse_table_records(
            files.withColumnRenamed("path", SOURCE_FILE_COLUMN),
            table,
            list(columns),
            [SOURCE_FILE_COLUMN],
        )
        write_tasks[table] = partial(
            warehouse.batch_table(table).write, df, run_id, rows_per_file
        )
    row_counts = run_concurrently(warehouse.spark, write_tasks)
    entries = _get_non_empty_files(files).select(
        "path", from_unix_seconds(F.unix_seconds(F.current_timestamp())), "file_id"
    )
    warehouse.batch_table(LEDGER_TABLE).write(
        entries.toDF("FILE_NAME", "LOAD_TIMESTAMP", "FILE_ID"), run_id
    )
    return {table: row_counts[table] for table in columns_by_table}


def prepare_next_run(warehouse: Warehouse, feed: Feed) -> int:
    """Return the next run ID from the ledger, clearing any partial output that a failed run wrote under that ID."""
    run_id = (warehouse.batch_table(LEDGER_TABLE).last_batch() or 0) + 1
    for table in (*feed.tables, QUARANTINE_TABLE):
        warehouse.batch_table(table).clear(run_id)
    return run_id


def append_new_files(
    deliveries: DataFrame | str,
    warehouse: Warehouse,
    feed: Feed = SHOP_FEED,
    earliest: bool = False,
    rows_per_file: int = CHUNK_ROWS,
) -> dict[str, int]:
    """Append the feed's files whose paths are not in the ledger, record them and return the row count per table.

    If a path arrived more than once, its latest arrival is loaded or, with ``earliest``, its first non-empty one.
    Files without records are not added to the ledger, so a redelivery can still be loaded. Each row stores its source
    path in ``_SOURCE_FILE``. A run that finds no new files writes nothing.

    A run writes one numbered batch to each table and commits by writing its ledger batch last. If it fails before
    that, the next run reuses its ID and overwrites any partial output.
    """
    run_id = prepare_next_run(warehouse, feed)
    with scratch.job(warehouse.spark) as scratch_space:
        arrivals = feed.listed(as_arrivals(warehouse.spark, deliveries))
        file_metadata = arrivals.select(
            file_path().alias("path"), "arrived_at", "file_id"
        )
        new_files = _exclude_loaded_keys(
            file_metadata,
            warehouse.batch_table(LEDGER_TABLE),
            run_id,
            "path",
            "FILE_NAME",
        )
        files_to_load = filter_by_file_ids(
            arrivals,
            (
                new_files
                if earliest
                else get_max_row_per_key(new_files, ["path"], ARRIVAL_ORDER)
            ),
        )
        if files_to_load.isEmpty():
            return {}
        files = materialize_split_files(feed.split(files_to_load), scratch_space)
        if earliest:
            files = files.join(
                scratch_space.save(get_redelivery_ids(_get_non_empty_files(files))),
                "file_id",
                "left_anti",
            )
        return _append_run(files, warehouse, run_id, rows_per_file)


def audit_ledger(warehouse: Warehouse, feed: Feed = SHOP_FEED) -> DataFrame:
    """Return each ledger entry with its table, run ID, file ID and the file's actual row count in that table."""
    entries = read_ledger(warehouse).select(
        F.col("FILE_NAME").alias("file_name"),
        feed.table_of(F.substring_index("FILE_NAME", "/", -1)).alias("table_name"),
        F.col(BATCH_COLUMN).cast("int").alias("load_run"),
        F.col("FILE_ID").alias("file_id"),
    )
    source_files = entries.select("file_name").limit(0)
    for table in map(warehouse.batch_table, feed.tables):
        if table.exists():
            source_files = source_files.union(table.read().select(SOURCE_FILE_COLUMN))
    return entries.join(
        source_files.groupBy("file_name").agg(F.count("*").alias("rows_loaded")),
        "file_name",
        "left",
    )
