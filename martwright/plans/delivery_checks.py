"""Pre-load checks for delivered files: routing, completeness, and change detection."""

import codecs
import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright import scratch
from martwright.functions.encoding import (
    LATIN_1,
    UTF_8,
    is_multibyte_utf8,
    latin1_to_utf8,
)
from martwright.functions.text import relabel
from martwright.operators.sizing import (
    MEGABYTE,
    materialize_for_join,
    repartition_small_input,
)
from martwright.operators.timelines import with_previous_row_id
from martwright.plans.shop_tables import TABLE_COLUMNS, SHOP_FEED
from martwright.session import create_report_df
from martwright.sinks.files import FileStore, write_files
from martwright.sources import csv_content
from martwright.sources.deliveries import (
    ARRIVAL_ORDER,
    Feed,
    get_latest_files,
    file_path,
    has_content_column,
    filter_by_file_ids,
    stem_table_name,
)

_TRANSCODE_SCHEMA = "file_id bigint, output_path string, bytes_in bigint, bytes_out bigint, sha256 string, was_utf8 boolean"


def _join_paths_to_ledger(
    arrivals: DataFrame, ledger: DataFrame, feed: Feed
) -> DataFrame:
    return (
        arrivals.groupBy("folder", "base_name")
        .agg(F.count("*").alias("arrivals"), F.max("arrived_at").alias("arrived_at"))
        .withColumns(
            {"path": file_path(), "table_name": feed.table_of(F.col("base_name"))}
        )
        .join(
            ledger.select("file_name", "load_timestamp"),
            F.col("path") == F.col("file_name"),
            "left",
        )
    )


def plan_file_routing(
    arrivals: DataFrame, ledger: DataFrame, feed: Feed = SHOP_FEED
) -> DataFrame:
    """Return each delivered path's target table and whether a ledger load would load, skip or ignore it.

    ``stem_table_name`` is the table name derived from the file stem, to help triage files not yet listed in the feed.
    """
    action = (
        F.when(F.isnull("table_name"), "ignore")
        .when(F.isnotnull("file_name"), "skip")
        .otherwise("load")
    )
    return _join_paths_to_ledger(arrivals, ledger, feed).select(
        "path",
        "arrivals",
        "table_name",
        stem_table_name(F.col("base_name")).alias("stem_table_name"),
        action.alias("action"),
        "load_timestamp",
    )


def freshness(
    arrivals: DataFrame,
    ledger: DataFrame,
    as_of: datetime,
    feed: Feed = SHOP_FEED,
    tolerance: timedelta = timedelta(days=7),
) -> DataFrame:
    """Report each table's last arrival time, last load time, and backlog for the ledger load.

    A path is pending from its first non-empty arrival. Paths whose latest file has no records cannot be loaded and are
    counted separately. ``status`` is ``silent`` if nothing arrived within ``tolerance`` before ``as_of`` (UTC), ``behind``
    if a path has been pending for longer than that, and ``fresh`` otherwise. Only files missing from the ledger are read.
    """
    listed_files = feed.listed(arrivals)
    activity = (
        _join_paths_to_ledger(listed_files, ledger, feed)
        .groupBy("table_name")
        .agg(
            F.max("arrived_at").alias("last_arrival_at"),
            F.max("load_timestamp").alias("last_load_at"),
        )
    )
    unloaded_files = listed_files.select(
        "file_id", file_path().alias("file_name")
    ).join(ledger, "file_name", "left_anti")
    backlog = (
        csv_content.first_chunk_per_file(
            feed.split(filter_by_file_ids(listed_files, unloaded_files))
        )
        .groupBy("table_name", "path")
        .agg(
            F.max_by("has_records", F.struct(*ARRIVAL_ORDER)).alias("is_waiting"),
            F.min(F.when(F.col("has_records"), F.col("arrived_at"))).alias("since"),
        )
        .groupBy("table_name")
        .agg(
            F.count_if("is_waiting").alias("paths_not_loaded"),
            F.count_if(~F.col("is_waiting")).alias("empty_paths"),
            F.min(F.when(F.col("is_waiting"), F.col("since"))).alias("waiting_since"),
        )
    )
    cutoff = F.lit(str(as_of - tolerance)).cast("timestamp_ntz")
    backlog_status = F.when(F.col("waiting_since") < cutoff, "behind").otherwise(
        "fresh"
    )
    status = F.when(F.col("last_arrival_at") >= cutoff, backlog_status).otherwise(
        "silent"
    )
    tables = create_report_df(
        arrivals.sparkSession, [(table,) for table in feed.tables], "table_name string"
    )
    report = tables.join(activity, "table_name", "left").join(
        backlog, "table_name", "left"
    )
    return report.fillna(0).withColumn("status", status)


def check_completeness(arrivals: DataFrame, feed: Feed = SHOP_FEED) -> DataFrame:
    """Report the latest file per folder and expected name as ``missing``, ``empty`` or ``ok``, with record counts."""
    expected = (
        arrivals.select("folder")
        .distinct()
        .withColumn("base_name", F.explode(F.lit(list(feed.files))))
    )
    delivered = (
        feed.split_current(arrivals)
        .groupBy("folder", "base_name")
        .agg(
            F.sum(csv_content.record_count()).alias("record_count"),
            F.sum(F.size("lines")).alias("lines"),
        )
    )
    record_count = F.col("record_count")
    status = (
        F.when(record_count.isNull(), "missing")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return expected.join(delivered, ["folder", "base_name"], "left").select(
        "folder",
        "base_name",
        status.alias("status"),
        record_count,
        (F.col("lines") - record_count).alias("malformed_count"),
        F.every(status == "ok")
        .over(Window.partitionBy("folder"))
        .alias("folder_complete"),
    )


def detect_header_drift(arrivals: DataFrame) -> DataFrame:
    """Return the latest files whose header differs from their table's declared columns, along with the differences.

    The load tolerates schema drift: without this check, a column dropped upstream would only appear as nulls, and a
    duplicate column would be silently ignored. A header with malformed quoting has no column names to compare.
    """
    expected_headers = {
        table: [name.upper() for name in names]
        for table, names in TABLE_COLUMNS.items()
    }
    expected = relabel(F.col("table_name"), expected_headers)
    header = F.col("header")
    duplicate_columns = F.filter(
        header, lambda name, index: F.array_position(header, name) <= index
    )
    files = csv_content.first_chunk_per_file(SHOP_FEED.split_current(arrivals))
    header_diffs = files.where(header.isNull() | (F.size(header) > 0)).select(
        "path",
        "table_name",
        F.sort_array(F.array_except(expected, header)).alias("missing_columns"),
        F.sort_array(F.array_except(header, expected)).alias("extra_columns"),
        F.sort_array(F.array_distinct(duplicate_columns)).alias("repeated_columns"),
        (
            F.array_intersect(header, expected) != F.array_intersect(expected, header)
        ).alias("is_reordered"),
        header.isNull().alias("is_broken"),
    )
    return header_diffs.where(
        "is_broken OR is_reordered OR array_size(concat(missing_columns, extra_columns, repeated_columns)) > 0"
    )


def diff_redeliveries(arrivals: DataFrame, feed: Feed = SHOP_FEED) -> DataFrame:
    """Compare each redelivered file in the feed with its previous arrival, at the byte and record level.

    Records are never joined to each other. Each counts +1 in its own file's comparison and -1 in the next arrival's, so
    a nonzero net count means it was added or removed. Only a record's SHA-256 is shuffled.
    """
    files = feed.listed(arrivals)
    file_metadata = files.select("file_id", "arrived_at", file_path().alias("path"))
    sign_by_file_id = F.create_map("file_id", F.lit(1), "previous_file_id", F.lit(-1))
    comparisons = (
        with_previous_row_id(
            file_metadata, "path", "arrived_at", "file_id", "previous_file_id"
        )
        .where(F.isnotnull("previous_file_id"))
        .select(
            F.struct("file_id", "previous_file_id").alias("pair"),
            F.explode(sign_by_file_id).alias("file_id", "sign"),
        )
    )
    paired_files = files.join(materialize_for_join(comparisons), "file_id")

    same_bytes = (
        paired_files.select("pair", F.sha2("content", 256).alias("digest"))
        .groupBy("pair")
        .agg((F.min("digest") == F.max("digest")).alias("same_bytes"))
    )
    chunks = feed.split(paired_files).repartition("file_id", "lines_before")
    net_count = F.col("surplus")
    changes = (
        csv_content.parse_record_cells(chunks, ["pair", "sign"])
        .groupBy("pair", F.unhex(F.sha2(F.to_json("cells"), 256)))
        .agg(F.sum("sign").alias("surplus"))
        .groupBy("pair")
        .agg(
            F.sum(F.when(net_count > 0, net_count)).alias("records_added"),
            F.sum(F.when(net_count < 0, -net_count)).alias("records_removed"),
        )
    )
    report = same_bytes.join(changes, "pair", "left").fillna(0)
    return report.select("pair.*", "same_bytes", "records_added", "records_removed")


def _transcode_batches(
    batches: Iterable[pa.RecordBatch], target: FileStore
) -> Iterator[pa.RecordBatch]:
    get_store = cache(FileStore)
    for file in (file for batch in batches for file in batch.to_pylist()):
        digest = hashlib.sha256()
        utf8_decoder = codecs.getincrementaldecoder(UTF_8)("ignore")
        bytes_in = bytes_out = valid_bytes = 0
        source_store = get_store(file.pop("store"))
        with source_store.open(file.pop("relative_path")) as reader, target.create(
            file["output_path"]
        ) as writer:
            while chunk := reader.read(MEGABYTE):
                digest.update(converted := chunk.decode(LATIN_1).encode())
                bytes_in, bytes_out = bytes_in + len(chunk), bytes_out + writer.write(
                    converted
                )
                valid_bytes += len(utf8_decoder.decode(chunk).encode())
        file |= {
            "bytes_in": bytes_in,
            "bytes_out": bytes_out,
            "sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist(
            [file | {"was_utf8": valid_bytes == bytes_in < bytes_out}]
        )


def transcode(arrivals: DataFrame, target: str, feed: Feed = SHOP_FEED) -> DataFrame:
    """Write the feed's latest files under ``target`` as UTF-8, with a ``_utf8`` suffix, and return a per-file report.

    All input is assumed to be ISO-8859-1. ``was_utf8`` flags files that were already UTF-8 and end up double-encoded.
    Files read from a folder are streamed, so they can be of any size.
    """
    spark = arrivals.sparkSession
    files = get_latest_files(feed.listed(arrivals))
    output_path = F.concat(
        F.regexp_replace(file_path(), r"\.csv\z", ""), F.lit("_utf8.csv")
    ).alias("output_path")
    if not has_content_column(files):
        file_locations = files.select("file_id", output_path, "store", "relative_path")
        file_locations = file_locations.repartition(
            spark.sparkContext.defaultParallelism, "file_id"
        )
        transcode_partition = partial(
            _transcode_batches, target=FileStore.at(spark, target)
        )
        return scratch.save(
            file_locations.mapInArrow(transcode_partition, _TRANSCODE_SCHEMA)
        )
    files = repartition_small_input(files, "file_id").withColumnRenamed(
        "content", "original"
    )
    converted = files.withColumn("content", latin1_to_utf8(F.col("original"))).select(
        "file_id",
        output_path,
        F.octet_length("original").cast("bigint").alias("bytes_in"),
        F.octet_length("content").cast("bigint").alias("bytes_out"),
        F.sha2("content", 256).alias("sha256"),
        is_multibyte_utf8(F.col("original")).alias("was_utf8"),
        "content",
    )
    return write_files(converted, "output_path", target)
