"""LSM-style log for incremental jobs, with batch appends and key lookups whose cost scales with the batch size.

Each batch is written as a new sorted run, bucketed and sorted by key hash, without rewriting existing data. Lookups
never shuffle the history: small key sets become a filter that prunes buckets and row groups, and large key sets are
shuffled to match the bucketing. An append periodically compacts the most recent runs into the new one, so the run
count and write amplification grow only logarithmically with the number of batches.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright import filesystem
from martwright.functions.names import identifier
from martwright.sinks.buckets import read_buckets, write_buckets
from martwright.sinks.warehouse import BATCH_COLUMN, Warehouse

RUNS_PER_LEVEL = 8

_KEY_HASH = "_key_hash"
_MOST_KEYS_IN_A_FILTER = 1_000
_RUN_NAME = re.compile(r"level(\d+)_batches(\d+)-(\d+)_buckets(\d+)_\w+")


class _SortedRun(NamedTuple):
    level: int
    first_batch: int
    last_batch: int
    buckets: int
    name: str


def _collect_filter_hashes(hashes_df: DataFrame) -> set[int] | None:
    """Collect the distinct key hashes, or return None if there are too many for an IN filter.

    Sampling the first rows is usually enough. A full scan and shuffle is needed only if a full sample has few distinct keys.
    """
    sample_size = 2 * _MOST_KEYS_IN_A_FILTER
    hash_rows = hashes_df.take(sample_size)
    if len(hash_rows) == sample_size and len(set(hash_rows)) <= _MOST_KEYS_IN_A_FILTER:
        hash_rows = hashes_df.distinct().take(_MOST_KEYS_IN_A_FILTER + 1)
    distinct_hashes = {row[0] for row in hash_rows}
    return distinct_hashes if len(distinct_hashes) <= _MOST_KEYS_IN_A_FILTER else None


class KeyedLog:
    """An append-only log of rows tagged with their batch ID in ``LOAD_BATCH``. Null is treated as a regular key value.

    A run is committed once its ``_COLUMNS`` schema file is written, and is then immutable. Runs superseded by compaction
    remain on disk for active readers, and their cleanup is left to a retention policy.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: Sequence[str]):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._name = name
        self._key = list(key)
        self._folder = f"{warehouse.location}/_logs/{name}"

    def _columns(self, run: _SortedRun) -> str:
        return filesystem.read_text_file(
            self._spark, f"{self._folder}/{run.name}/_COLUMNS"
        )

    def _runs(self) -> list[_SortedRun]:
        matches = filter(
            None,
            map(
                _RUN_NAME.fullmatch,
                filesystem.list_directory(self._spark, self._folder),
            ),
        )
        all_runs = [
            _SortedRun(*map(int, match.groups()), match[0]) for match in matches
        ]
        active_runs = []
        for run in sorted(all_runs, key=lambda run: (run.first_batch, -run.last_batch)):
            if (
                not active_runs or run.last_batch > active_runs[-1].last_batch
            ) and self._columns(run):
                active_runs.append(run)
        return active_runs

    def _read(self, runs: Sequence[_SortedRun]) -> DataFrame:
        run_names = [run.name for run in runs]
        return read_buckets(
            self._spark,
            self._folder,
            run_names,
            self._columns(runs[-1]),
            _KEY_HASH,
            runs[-1].buckets,
        )

    def _worth_keeping(self, merged_df: DataFrame) -> DataFrame:
        return merged_df

    def last_batch(self) -> int | None:
        return max((run.last_batch for run in self._runs()), default=None)

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append a batch idempotently. Batch IDs must increase; an ID at or below the last committed one is skipped."""
        runs, runs_to_compact, level = self._runs(), [], 0
        if runs and batch <= runs[-1].last_batch:
            return
        num_buckets = (
            runs[-1].buckets
            if runs
            else int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        while (
            len(level_runs := [run for run in runs if run.level == level])
            >= RUNS_PER_LEVEL - 1
        ):
            runs_to_compact, level = level_runs + runs_to_compact, level + 1
        rows = rows.withColumns(
            {BATCH_COLUMN: F.lit(batch).cast("long"), _KEY_HASH: F.xxhash64(*self._key)}
        )
        if runs_to_compact:
            existing_df = self._spark.read.schema(rows.schema).parquet(
                *(f"{self._folder}/{run.name}" for run in runs_to_compact)
            )
            rows = self._worth_keeping(existing_df.union(rows))
        first_batch = runs_to_compact[0].first_batch if runs_to_compact else batch
        run_dir = f"{self._folder}/level{level}_batches{first_batch}-{batch}_buckets{num_buckets}_{uuid.uuid4().hex}"
        write_buckets(rows, run_dir, _KEY_HASH, num_buckets, may_have_hot_keys=True)
        filesystem.write_note(
            self._spark, f"{run_dir}/_COLUMNS", rows.schema.toNullable().toDDL()
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a previously appended batch."""
        (run,) = (
            run for run in self._runs() if run.first_batch <= batch_id <= run.last_batch
        )
        run_df = self._spark.read.schema(self._columns(run)).parquet(
            f"{self._folder}/{run.name}"
        )
        return run_df.where(F.col(BATCH_COLUMN) == batch_id).drop(
            BATCH_COLUMN, _KEY_HASH
        )

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return all rows for ``keys``, whose key columns must match the log's types. Requires at least one batch.

        Keys are matched by a 64-bit hash, so a rare hash collision also returns all rows of an unrelated key.
        """
        history_df = self._read(self._runs())
        hashes_df = keys.select(F.xxhash64(*self._key).alias(_KEY_HASH))
        if (filter_hashes := _collect_filter_hashes(hashes_df)) is None:
            return history_df.join(
                hashes_df.distinct().hint("shuffle_hash"), _KEY_HASH, "left_semi"
            ).drop(_KEY_HASH)
        return history_df.where(
            f"{_KEY_HASH} IN ({', '.join(map(str, filter_hashes))})"
            if filter_hashes
            else "false"
        ).drop(_KEY_HASH)


class KeyedTable(KeyedLog):
    """An upsert log: each batch replaces all rows for its keys. A view with the same name exposes the current rows."""

    def _worth_keeping(self, merged_df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(
            Window.partitionBy(*self._key).orderBy(F.desc(BATCH_COLUMN))
        )
        return merged_df.withColumn("_age", batch_rank).where("_age = 1").drop("_age")

    def append(self, rows: DataFrame, batch: int) -> None:
        super().append(rows, batch)
        # Empty runs have no data files, so write a schema-only Parquet file for the view's schema inference.
        if not filesystem.exists(self._spark, f"{self._folder}/no_rows/_SUCCESS"):
            empty_df = rows.withColumn(BATCH_COLUMN, F.lit(batch).cast("long")).limit(0)
            empty_df.write.parquet(f"{self._folder}/no_rows", "append")
        path_glob = (
            f"{self._folder}/{{no_rows,{','.join(run.name for run in self._runs())}}}"
        )
        columns_sql, key_sql = (
            ", ".join(map(identifier, names)) for names in (rows.columns, self._key)
        )
        self._warehouse.replace_view(
            self._name,
            f"""SELECT {columns_sql} FROM (
                SELECT *, rank() OVER (PARTITION BY {key_sql} ORDER BY {BATCH_COLUMN} DESC) AS _age
                FROM parquet.{identifier(path_glob)}
            ) WHERE _age = 1""",
        )
