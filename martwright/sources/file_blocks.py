"""Read files stored as table rows and split at arbitrary byte offsets, e.g. by a message queue or chunked upload.

Each row has a ``path``, a unique ``block_id`` and ``content``; a file is its path's blocks concatenated in ID order.
No task has to hold a whole file in memory. The bytes are stored in fixed-size segments, so any offset can be located
by division, and are then read by byte range like any other large file.
"""

import io
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.sizing import MEGABYTE
from martwright.scratch import Scratch
from martwright.sinks.files import FileStore, write_files
from martwright.sources import large_csv

SEGMENT_BYTES = 4 * MEGABYTE

_IDS_PER_STRETCH = 4096


class _SegmentedFile(io.RawIOBase):
    """A file-like reader over a folder of numbered segments. The last segment is never full, which signals EOF."""

    def __init__(self, store: FileStore, folder: str, segment_bytes: int):
        self._store = store
        self._folder = folder
        self._segment_bytes = segment_bytes
        self._position = 0
        self._number = None
        self._segment = b""

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_END:
            raise io.UnsupportedOperation("A segmented file does not know its length.")
        self._position = offset + (self._position if whence == io.SEEK_CUR else 0)
        return self._position

    def readinto(self, buffer) -> int:
        segment_index, start = divmod(self._position, self._segment_bytes)
        if segment_index != self._number:
            with self._store.open(f"{self._folder}/{segment_index}") as segment:
                self._number, self._segment = segment_index, segment.read()
        data = self._segment[start : start + len(buffer)]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _with_offsets(blocks_df: DataFrame, scratch_space: Scratch) -> DataFrame:
    """Add each block's byte ``offset`` in its file, using running sums within and across buckets of block IDs."""
    blocks_df = blocks_df.select(
        "path",
        "block_id",
        "content",
        F.expr(f"block_id DIV {_IDS_PER_STRETCH} AS stretch"),
    )
    size = F.octet_length("content")
    bucket_sizes_df = blocks_df.groupBy("path", "stretch").agg(
        F.sum(size).alias("total")
    )
    bucket_offset = F.sum("total").over(
        Window.partitionBy("path").orderBy("stretch")
    ) - F.col("total")
    offsets_df = scratch_space.save(
        bucket_sizes_df.select("path", "stretch", bucket_offset.alias("start"))
    )
    offset_in_bucket = (
        F.sum(size).over(Window.partitionBy("path", "stretch").orderBy("block_id"))
        - size
    )
    return blocks_df.join(offsets_df, ["path", "stretch"]).withColumn(
        "offset", F.col("start") + offset_in_bucket
    )


def _assemble_segments(blocks_df: DataFrame, size: int) -> DataFrame:
    segment_expr = f"explode(sequence(offset DIV {size}, (offset + octet_length(content)) DIV {size})) AS segment"
    start = f"greatest(segment * {size} - offset, 0)"
    end = f"(segment + 1) * {size} - offset"
    slices_df = blocks_df.selectExpr("*", segment_expr).selectExpr(
        "path",
        "segment",
        "block_id",
        f"substring(content, int({start}) + 1, int({end} - {start})) AS piece",
    )
    return slices_df.groupBy("path", "segment").agg(
        F.expr("listagg(piece) WITHIN GROUP (ORDER BY block_id) AS content")
    )


def read_csv_parts(blocks_df: DataFrame, scratch_space: Scratch) -> DataFrame:
    """Read each ``path`` as parts aligned to record boundaries, for use with ``split_files``.

    The result is valid until ``scratch_space`` is cleaned up. An empty file yields one empty part. Rows with a null
    ``path``, ``block_id`` or ``content`` are dropped.
    """
    folder = scratch_space.new_folder()
    with_offsets_df = _with_offsets(
        blocks_df.select("path", "block_id", "content").dropna(), scratch_space
    )
    segments_df = _assemble_segments(with_offsets_df, SEGMENT_BYTES).withColumns(
        {
            "relative_path": F.sha2("path", 256),
            "name": F.concat_ws("/", F.sha2("path", 256), "segment"),
            "length": F.octet_length("content"),
        }
    )
    files_df = (
        write_files(segments_df, "name", folder)
        .groupBy("path", "relative_path")
        .agg(F.sum("length").alias("length"))
    )
    files_df = files_df.withColumn(
        "store", F.lit(FileStore.at(blocks_df.sparkSession, folder).uri)
    )
    return large_csv.read_parts(
        files_df, partial(_SegmentedFile, segment_bytes=SEGMENT_BYTES)
    )
