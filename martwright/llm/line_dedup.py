"""Incrementally remove lines shared by many documents, using LSM-style sorted runs of line hashes.

Lines are normalized by trimming whitespace and lowercasing ASCII letters. A run stores the sorted 128-bit hashes of
normalized lines with their document frequencies. All runs use the same bucketing, so a sort-merge join reads them in
place and only the new batch is shuffled.
"""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import filesystem, scratch
from martwright.llm.words import WHITE_SPACE, ascii_lower
from martwright.operators.joins import skew_join
from martwright.operators.sizing import with_columns_once
from martwright.scratch import Scratch
from martwright.sinks.buckets import read_buckets, write_buckets

_RUN_NAME = re.compile(r"level(\d+)_batches(\d+)-(\d+)_buckets(\d+)_\w+")


class Run(NamedTuple):
    level: int
    first_batch: int
    last_batch: int
    buckets: int
    name: str


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return the document ``key``, ``line`` number and ``hash`` of every non-blank line."""
    lines = docs.select(_document_key(), "text").select(
        "key", F.posexplode(_split_lines(F.col("text"))).alias("line", "content")
    )
    stripped = F.btrim("content", F.lit(WHITE_SPACE))
    return lines.where(stripped != "").select(
        "key", "line", F.unhex(F.md5(ascii_lower(stripped))).alias("hash")
    )


class LineStore:
    """Document counts per line across all batches, persisted in ``folder``.

    A line is common once it appears in at least ``min_documents`` documents.

    Each batch adds a run at level 0, and ``fanout`` runs of one level are compacted into one run at the next, so the
    number of runs grows logarithmically with the number of batches. Runs are immutable and visible only once complete,
    so a job killed at any point can safely be rerun. Always reopen a folder with the same ``min_documents``.
    The store never deletes data; folders that ``runs`` no longer lists are safe to delete.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_documents: int = 10, fanout: int = 3
    ):
        if min_documents < 1 or fanout < 2:
            raise ValueError("min_documents must be at least 1, and fanout at least 2.")
        self._spark, self._folder = spark, folder
        self._min_documents = min_documents
        self._fanout = fanout

    def runs(self) -> list[Run]:
        """Return the complete runs not superseded by compaction, oldest first."""
        matches = filter(
            None,
            map(
                _RUN_NAME.fullmatch,
                filesystem.list_directory(self._spark, self._folder),
            ),
        )
        all_runs = [Run(*map(int, match.groups()), match[0]) for match in matches]
        live_runs = []
        for run in sorted(all_runs, key=lambda run: (run.first_batch, -run.level)):
            is_superseded = live_runs and run.last_batch <= live_runs[-1].last_batch
            if not is_superseded and filesystem.exists(
                self._spark, f"{self._folder}/{run.name}/_COMPLETE"
            ):
                live_runs.append(run)
        return live_runs

    def _read(self, *runs: Run) -> DataFrame:
        names = [run.name for run in runs]
        return read_buckets(
            self._spark,
            self._folder,
            names,
            "hash BINARY, documents BIGINT",
            "hash",
            runs[0].buckets,
        )

    def _write(
        self,
        counts: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        num_buckets: int,
    ) -> None:
        folder = f"{self._folder}/level{level}_batches{first_batch}-{last_batch}_buckets{num_buckets}_{uuid.uuid4().hex}"
        write_buckets(counts, folder, "hash", num_buckets)
        filesystem.write_note(self._spark, f"{folder}/_COMPLETE")

    def _merged(self, runs: list[Run]) -> DataFrame:
        return (
            self._read(*runs).groupBy("hash").agg(F.sum("documents").alias("documents"))
        )

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.where(F.col("documents") >= self._min_documents).select("hash")

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs()[-self._fanout :]) == self._fanout
            and latest_runs[0].level == latest_runs[-1].level
        ):
            first, last = latest_runs[0], latest_runs[-1]
            self._write(
                self._merged(latest_runs),
                first.level + 1,
                first.first_batch,
                last.last_batch,
                first.buckets,
            )

    def add(self, line_hashes: DataFrame, batch: int) -> None:
        """Add the document counts for a batch of ``hash_lines`` output.

        Batch numbers increase from 0; a batch at or below the latest stored number is ignored. Lines already common in
        an existing run need no further counting and are removed with an anti-join.
        """
        self._compact()
        runs = self.runs()
        if runs and batch <= runs[-1].last_batch:
            return
        num_buckets = (
            runs[0].buckets
            if runs
            else int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        counts = line_hashes.groupBy("hash").agg(
            F.count_distinct("key").alias("documents")
        )
        for run in runs:
            counts = counts.join(
                self._common(self._read(run)).hint("merge"), "hash", "left_anti"
            )
        self._write(counts, 0, batch, batch, num_buckets)
        self._compact()

    def common_hashes(self) -> DataFrame:
        """Return the ``hash`` of every line that has reached the ``min_documents`` threshold."""
        runs = self.runs()
        return (
            self._common(self._merged(runs))
            if runs
            else self._spark.createDataFrame([], "hash BINARY")
        )

    def clean_batch(self, docs: DataFrame, batch: int) -> DataFrame:
        """Add a batch of documents and clean it like ``drop_common_lines``, using counts from all batches so far."""
        with Scratch(self._spark) as scratch_space:
            line_hashes = scratch_space.save(hash_lines(docs))
            self.add(line_hashes, batch)
            return _remove_lines(
                docs, line_hashes, scratch_space.save(self.common_hashes())
            )


def _remove_lines(
    docs: DataFrame, line_hashes: DataFrame, common_hashes: DataFrame
) -> DataFrame:
    """Remove common lines. Only line numbers are joined to the documents, so exploded text is never shuffled."""
    to_drop = (
        skew_join(line_hashes, common_hashes, "hash", "left_semi")
        .groupBy("key")
        .agg(F.collect_set("line").alias("dropped"))
    )
    df = docs.select(_document_key(), F.struct("*").alias("document")).join(
        scratch.save(to_drop), "key", "left"
    )
    df = with_columns_once(df, lines=_split_lines(F.col("document.text")))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    document = (
        F.col("document")
        .withField(
            "text",
            F.when(F.col("dropped").isNull(), F.col("document.text")).otherwise(
                cleaned_text
            ),
        )
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", F.zeroifnull(F.array_size("dropped")).cast("long"))
    )
    return df.select(document.alias("document")).select("document.*")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, num_batches: int = 4
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from ``text``, keeping every row of ``docs``.

    Adds or replaces ``n_lines`` (before removal) and ``n_dropped``. The corpus is added to a store in ``num_batches``
    batches and cleaned after the last one, so a common line is removed from every document and the result does not
    depend on the number of batches.

    Blank lines are always kept. Null or empty text counts as one blank line and is left unchanged. A line counts once
    per document, and rows with the same ``doc_id`` and text count as one document; null is treated as a regular id.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch_space:
        batch_expr = F.pmod(F.xxhash64("key"), F.lit(num_batches))
        line_hashes = scratch_space.save(
            hash_lines(docs).withColumn("batch", batch_expr), "batch"
        )
        store = LineStore(spark, scratch_space.new_folder(), min_documents)
        for batch in range(num_batches):
            store.add(line_hashes.where(F.col("batch") == batch), batch)
        return _remove_lines(
            docs, line_hashes, scratch_space.save(store.common_hashes())
        )


def strip_boilerplate(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Apply ``drop_common_lines``, keeping exactly the input columns and dropping documents that become blank."""
    metadata = F.struct("*").withField("text", F.lit(None).cast("string"))
    cleaned_docs = drop_common_lines(
        docs.select("doc_id", "text", metadata.alias("document")), min_documents
    )
    retained_docs = cleaned_docs.where(
        (F.col("n_dropped") == 0) | (F.btrim("text", F.lit(WHITE_SPACE)) != "")
    )
    return retained_docs.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")
