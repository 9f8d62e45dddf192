"""Parquet tables in a single catalog schema, with the three write modes that the jobs need.

* ``SnapshotTable``: full overwrite.
* ``BatchTable``: append in numbered batches; rewriting a batch number overwrites that batch.
* ``PeriodTable``: overwrite only the partitions affected by a change.

All state needed for a restart is stored in the warehouse folder, so a session without a persistent metastore can
recover its tables and views. Each table supports one writer at a time.
"""

import json
import logging
import re
from collections.abc import Collection, Iterable, Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright import filesystem, scratch
from martwright.errors import JobError, MissingInputError
from martwright.functions.names import identifier, string_literal
from martwright.sinks.metrics import write_with_row_count

log = logging.getLogger(__name__)

BATCH_COLUMN = "LOAD_BATCH"
PERIOD_COLUMN = "period"

# Replaces the schema name in stored view definitions, so the folder can be reopened under any schema name.
_SCHEMA_PLACEHOLDER = "`{schema}`."


class Warehouse:
    """A catalog schema and the folder that holds its tables. The schema is created if it is missing."""

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        self.spark, self.schema = spark, schema
        location = location and filesystem.qualify_path(spark, location)
        location_clause = f"LOCATION {string_literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {identifier(schema)} {location_clause}")
        self.location = (
            location or spark.catalog.getDatabase(identifier(schema)).locationUri
        )
        # Batch folders created through this instance. Compaction may delete only these.
        self.own_folders: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty schema in the cluster's shared scratch space."""
        folder = scratch.new_folder(spark, "run")
        return cls(spark, folder.rpartition("/")[2], folder)

    @classmethod
    def reopen(
        cls, spark: SparkSession, location: str, schema: str | None = None
    ) -> "Warehouse":
        """Open an existing warehouse and register its tables and views. ``schema`` defaults to the folder name."""
        if not filesystem.exists(spark, location):
            raise MissingInputError(f"There is no warehouse at {location}.")
        folder_name = location.rstrip("/").rpartition("/")[2].removesuffix(".db")
        warehouse = cls(
            spark, schema or re.sub(r"\W", "_", folder_name, flags=re.ASCII), location
        )
        for name in warehouse.stored_names():
            warehouse.attach(name)
        return warehouse

    def stored_names(self) -> list[str]:
        """Return the lowercase names of the stored tables, followed by those of the stored views."""
        tables, views = (
            filesystem.list_directory(self.spark, self.location + suffix)
            for suffix in ("", "/_views")
        )
        return [
            *sorted(name for name in tables if self.table(name).stored_kind()),
            *sorted(views),
        ]

    def table(self, name: str) -> "SnapshotTable":
        return SnapshotTable(self, name)

    def batch_table(self, name: str) -> "BatchTable":
        return BatchTable(self, name)

    def period_table(self, name: str) -> "PeriodTable":
        return PeriodTable(self, name)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace a table and return its new contents."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def _view_note(self, name: str) -> str:
        return f"{self.location}/_views/{name.lower()}"

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a view and persist its SQL, which must backtick-quote this schema and its objects."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(name).name} AS {query}")
        query_template = query.replace(
            f"{identifier(self.schema)}.", _SCHEMA_PLACEHOLDER
        )
        filesystem.write_note(self.spark, self._view_note(name), query_template)

    def attach(self, name: str) -> bool:
        """Register a stored table, or a view and its dependencies, in the catalog. Return whether it exists."""
        if not (query := filesystem.read_text_file(self.spark, self._view_note(name))):
            return self.find(name).exists()
        for dependency in re.findall(
            f"{re.escape(_SCHEMA_PLACEHOLDER)}`([^`]+)`", query
        ):
            self.attach(dependency)
        query = query.replace(_SCHEMA_PLACEHOLDER, f"{identifier(self.schema)}.")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(name).name} AS {query}")
        return True

    def find(self, name: str) -> "Table":
        """Return the named table as the ``Table`` subclass that matches its stored kind."""
        kind = self.table(name).stored_kind()
        return {BatchTable.KIND: BatchTable, PeriodTable.KIND: PeriodTable}.get(
            kind, SnapshotTable
        )(self, name)

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        self.attach(name)
        return self.find(name).read()


class Table:
    """Base class for the three table kinds. Their folder layouts differ, so the first write records the kind."""

    KIND: str

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self._own_folders = warehouse.own_folders
        self.name = f"{identifier(warehouse.schema)}.{identifier(name)}"
        self.folder = f"{warehouse.location}/{name.lower()}"

    def exists(self) -> bool:
        """Return whether the table exists, registering it in the catalog if an earlier session wrote it."""
        return self.spark.catalog.tableExists(self.name) or self._attach()

    def read(self) -> DataFrame:
        if not self.exists():
            raise MissingInputError(f"Table {self.name} has not been written yet.")
        return self.spark.table(self.name)

    def stored_kind(self) -> str:
        return filesystem.read_text_file(self.spark, f"{self.folder}/_KIND")

    def _claim_folder(self) -> None:
        if not (kind := self.stored_kind()):
            filesystem.write_note(self.spark, f"{self.folder}/_KIND", self.KIND)
        elif kind != self.KIND:
            raise JobError(
                f"Table {self.name} was written by another kind of load; use a schema of its own for each."
            )

    def _attach(self) -> bool:
        raise NotImplementedError

    def _register(
        self, schema: StructType, folder: str, partition_column: str | None = None
    ) -> None:
        """Register an external table in the catalog. Dropping it never deletes the data files."""
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {string_literal(folder)}"
        )

    def _stored_partitions(self, partition_column: str) -> list[str]:
        names = filesystem.list_directory(self.spark, self.folder)
        return sorted(
            name.partition("=")[2]
            for name in names
            if name.startswith(f"{partition_column}=")
        )

    def _register_partitions(self, partition_column: str, values: Iterable) -> None:
        if clauses := " ".join(
            f"PARTITION ({partition_column} = {string_literal(str(value))})"
            for value in values
        ):
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(self.name)

    def _write(self, rows: DataFrame, folder: str, rows_per_file: int) -> int:
        options = {"maxRecordsPerFile": rows_per_file}
        count = write_with_row_count(
            rows,
            lambda writer: writer.mode("overwrite").options(**options).parquet(folder),
        )
        log.info("Wrote %d rows to %s", count, self.name)
        return count


class SnapshotTable(Table):
    """A table that alternates between two folders: writes go to the inactive one, then the catalog switches to it.

    A failed write leaves the previous snapshot intact, and the new snapshot can be derived from the previous one.
    """

    KIND = "snapshot"
    _MARKER = "_VERSION_"

    def _side(self, version: int) -> str:
        return f"{self.folder}/{'odd' if version % 2 else 'even'}"

    def _version(self) -> int:
        """Return the latest committed version, or 0 if no write has completed."""
        names = [
            name
            for parity in (0, 1)
            for name in filesystem.list_directory(self.spark, self._side(parity))
        ]
        return max(
            (
                int(name.removeprefix(self._MARKER))
                for name in names
                if name.startswith(self._MARKER)
            ),
            default=0,
        )

    def _attach(self) -> bool:
        if version := self._version():
            self._register(
                self.spark.read.parquet(self._side(version)).schema, self._side(version)
            )
        return version > 0

    def replace(self, rows: DataFrame, rows_per_file: int = 0) -> int:
        """Create or replace the table and return its row count. A ``rows_per_file`` of 0 means no limit."""
        self._claim_folder()
        version = self._version() + 1
        count = self._write(rows, self._side(version), rows_per_file)
        filesystem.write_note(
            self.spark, f"{self._side(version)}/{self._MARKER}{version}"
        )
        if (
            self.spark.catalog.tableExists(self.name)
            and self.spark.table(self.name).dtypes == rows.dtypes
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {string_literal(self._side(version))}"
            )
            self.spark.catalog.refreshTable(self.name)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self._register(rows.schema, self._side(version))
        return count


class BatchTable(Table):
    """A table partitioned by batch number. A batch may add new columns, which are null in other batches."""

    KIND = "batches"
    _MARKER = "_COMPLETE"
    _HOLDS_ALL_EARLIER = "_COMPACTED"

    def _batch_folder(self, batch: int) -> str:
        return f"{self.folder}/{BATCH_COLUMN}={batch}"

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return filesystem.exists(
            self.spark, f"{self._batch_folder(batch)}/{self._MARKER}"
        )

    def _complete_batches(self) -> Iterator[int]:
        """Yield committed batch numbers, newest first, stopping after the latest compacted batch."""
        for batch in filter(
            self.has_batch,
            sorted(map(int, self._stored_partitions(BATCH_COLUMN)), reverse=True),
        ):
            yield batch
            if filesystem.exists(
                self.spark, f"{self._batch_folder(batch)}/{self._HOLDS_ALL_EARLIER}"
            ):
                return

    def _attach(self) -> bool:
        if batches := list(self._complete_batches()):
            df = self.spark.read.option("mergeSchema", "true").parquet(
                *map(self._batch_folder, reversed(batches))
            )
            self._register(
                StructType(list(df.schema)).add(BATCH_COLUMN, "long"),
                self.folder,
                BATCH_COLUMN,
            )
            self._register_partitions(BATCH_COLUMN, batches)
        return bool(batches)

    def last_batch(self) -> int | None:
        return next(self._complete_batches(), None)

    def _write_batch(self, rows: DataFrame, batch: int, rows_per_file: int) -> int:
        if not filesystem.exists(self.spark, self._batch_folder(batch)):
            self._own_folders.add(self._batch_folder(batch))
        return self._write(rows, self._batch_folder(batch), rows_per_file)

    def write(self, rows: DataFrame, batch: int, rows_per_file: int = 0) -> int:
        """Overwrite a batch with ``rows``, creating the table if needed, and return the row count."""
        self._claim_folder()
        if not self.exists():
            self._register(
                StructType(list(rows.schema)).add(BATCH_COLUMN, "long"),
                self.folder,
                BATCH_COLUMN,
            )
        else:
            existing_columns = self.spark.table(self.name).columns
            if new_fields := StructType(
                [field for field in rows.schema if field.name not in existing_columns]
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
                )
        count = self._write_batch(rows, batch, rows_per_file)
        self._register_partitions(BATCH_COLUMN, [batch])
        filesystem.write_note(self.spark, f"{self._batch_folder(batch)}/{self._MARKER}")
        return count

    def compact(self, batch: int, num_files: int, rows_per_file: int = 0) -> None:
        """Rewrite all rows as one new batch, which supersedes all earlier batches once committed.

        Superseded batches are deleted if this ``Warehouse`` instance created them. Others stay on disk, unread.
        """
        superseded_folders = set(map(self._batch_folder, self._complete_batches()))
        self._write_batch(
            self.read().drop(BATCH_COLUMN).repartition(num_files), batch, rows_per_file
        )
        for marker in (self._HOLDS_ALL_EARLIER, self._MARKER):
            filesystem.write_note(self.spark, f"{self._batch_folder(batch)}/{marker}")
        self.spark.sql(f"DROP TABLE {self.name}")
        self._attach()
        for folder in superseded_folders & self._own_folders:
            filesystem.remove_temp_directory(self.spark, folder)
        if superseded_folders - self._own_folders:
            log.info(
                "The batches before %d in %s are no longer read and can be removed",
                batch,
                self.folder,
            )

    def clear(self, batch: int) -> None:
        """Truncate a batch if an earlier attempt wrote to it."""
        if filesystem.exists(self.spark, self._batch_folder(batch)) and self.exists():
            self.write(self.read().drop(BATCH_COLUMN).limit(0), batch)


class PeriodTable(Table):
    """A table partitioned by a string column ``period`` (e.g. a month), so a merge rewrites only a few partitions.

    Spark's dynamic partition overwrite is not atomic, so an interrupted write could lose data. The affected rows are
    therefore backed up first, and restored by the next update if this one does not finish. Until then, ``read``
    serves them from the backup.
    """

    KIND = "periods"

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name)
        self._set_aside = f"{self.folder}/_before_update"
        self._unfinished = f"{self.folder}/_unfinished_update"

    def _attach(self) -> bool:
        if periods := self.periods():
            df = self.spark.read.parquet(f"{self.folder}/{PERIOD_COLUMN}={periods[0]}")
            self._register(
                StructType(list(df.schema)).add(PERIOD_COLUMN, "string"),
                self.folder,
                PERIOD_COLUMN,
            )
            self._register_partitions(PERIOD_COLUMN, periods)
        return bool(periods)

    def periods(self) -> list[str]:
        return self._stored_partitions(PERIOD_COLUMN)

    def _untouched_by_unfinished_update(self) -> list[str] | None:
        marker_json = filesystem.read_text_file(self.spark, self._unfinished)
        return json.loads(marker_json) if marker_json.endswith("]") else None

    def read(self) -> DataFrame:
        """Read the table as of the last completed update."""
        if (unaffected := self._untouched_by_unfinished_update()) is None:
            return super().read()
        backup_df = self.spark.read.parquet(f"{self._set_aside}/rows")
        return (
            backup_df.union(super().read().where(F.col(PERIOD_COLUMN).isin(unaffected)))
            if unaffected
            else backup_df
        )

    def begin_update(self, schema: StructType) -> DataFrame:
        """Create the table if it is missing, roll back any incomplete update, and return the current rows."""
        self._claim_folder()
        if not self.spark.catalog.tableExists(self.name):
            self._register(schema, self.folder, PERIOD_COLUMN)
            self._register_partitions(PERIOD_COLUMN, self.periods())
        if (unaffected := self._untouched_by_unfinished_update()) is not None:
            backup_df = self.spark.read.schema(schema).parquet(
                f"{self._set_aside}/rows"
            )
            self._swap_in(backup_df, set(self.periods()) - set(unaffected))
        return self.spark.table(self.name)

    def finish_update(self, rows: DataFrame, periods: Collection[str]) -> None:
        """Overwrite the given periods with ``rows``. Each row must belong to one of them or to a new period."""
        backup_df = self.spark.table(self.name).where(
            F.col(PERIOD_COLUMN).isin(list(periods))
        )
        backup_df.write.mode("overwrite").parquet(f"{self._set_aside}/rows")
        unaffected = [period for period in self.periods() if period not in periods]
        filesystem.write_note(self.spark, self._unfinished, json.dumps(unaffected))
        self._swap_in(rows, periods)

    def _swap_in(self, rows: DataFrame, periods: Collection[str]) -> None:
        metrics = Observation()
        df = rows.hint("rebalance", PERIOD_COLUMN).observe(
            metrics, F.collect_set(PERIOD_COLUMN).alias("periods")
        )
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, "overwrite", PERIOD_COLUMN
        )
        for empty_period in (
            set(periods).intersection(self.periods()).difference(metrics.get["periods"])
        ):
            rows.drop(PERIOD_COLUMN).limit(0).write.parquet(
                f"{self.folder}/{PERIOD_COLUMN}={empty_period}", "overwrite"
            )
        self._register_partitions(PERIOD_COLUMN, metrics.get["periods"])
        filesystem.write_note(self.spark, self._unfinished)


def periods_of(rows: DataFrame) -> list[str]:
    """Return the sorted distinct ``period`` values. Calendar periods have low cardinality, so collecting is safe."""
    return sorted(
        row[PERIOD_COLUMN] for row in rows.select(PERIOD_COLUMN).distinct().collect()
    )
