"""Split large CSV files into parts that tasks can read in parallel.

Spark cannot split a multiline CSV file, because a task that starts mid-file cannot tell whether it is inside a quoted
field. A line can start in only two states, though: inside quotes (open) or outside them (closed). Each block is
therefore scanned independently for both states, and a window over the small set of scan results resolves the actual
one. The file is then read, or copied, in parts that start at record boundaries and each include the header.

This works on bytes, for any ASCII-compatible encoding, and handles malformed quoting exactly as ``csv_content`` does.
"""

import codecs
import io
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martwright import filesystem, scratch
from martwright.errors import JobError
from martwright.operators.sizing import MEGABYTE
from martwright.sinks.files import FileStore
from martwright.sources.listing import list_files

PART_BYTES = 16 * MEGABYTE

# Opens a path in a store as a seekable binary file.
Opener = Callable[[FileStore, str], BinaryIO]

_MOST_PARTS_PER_TASK = 16
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPENING_COST_BYTES = 64 * 1024
# Matches text in which every quoted field is closed. A quote opens a quoted field only at the start of a field.
_CLOSED_TEXT = re.compile(rb'(?:[^"]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+')
_QUOTED_TEXT = re.compile(rb'"(?<![^,\n]")(?:[^"]++|"")*+"?+')
_FILLED_LINE = re.compile(rb"^(?!\r?\n|\Z)", re.MULTILINE)
_SOUND_FIELD = rb"""(?:"(?:[^"]++|"")*+"|[^,"]*+)"""
_SOUND_RECORD = re.compile(
    rb"(?:\r?\n)*+%b(?:,%b)*+(?:\r?\n)?" % (_SOUND_FIELD, _SOUND_FIELD)
)
_OUTCOME = pa.struct(
    {
        "start": pa.int64(),
        "ends_open": pa.int64(),
        "lines": pa.int64(),
        "has_records": pa.bool_(),
    }
)
_BLOCKS = pa.schema(
    {
        "store": pa.string(),
        "relative_path": pa.string(),
        "length": pa.int64(),
        "line_start": pa.int64(),
        "closed": _OUTCOME,
        "open": _OUTCOME,
    }
)
_FILE = ["store", "relative_path"]
_PARTS = "source_path string, part bigint, part_path string, size_bytes bigint"


def _ends_inside_quotes(lines: bytes, starts_in_quotes: bool) -> bool:
    return not _CLOSED_TEXT.fullmatch(b'"' + lines if starts_in_quotes else lines)


def _read_to_record_end(file: BinaryIO, is_open: bool) -> bytes:
    """Read from the current position to the end of the record, or to EOF."""
    lines = []
    while line := file.readline():
        lines.append(line)
        is_open = _ends_inside_quotes(line, is_open)
        if not is_open and line not in (b"\n", b"\r\n"):
            break
    return b"".join(lines)


def _find_next_line_start(file: BinaryIO, offset: int) -> int:
    if offset == 0:
        file.seek(0)
        return (
            len(codecs.BOM_UTF8)
            if file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
            else 0
        )
    file.seek(offset - 1)
    return offset - 1 + len(file.readline())


def _read_header(file: BinaryIO) -> bytes:
    """Read the first record, without a byte order mark."""
    file.seek(_find_next_line_start(file, 0))
    return _read_to_record_end(file, is_open=False)


def _count_fields(record: bytes) -> int | None:
    """Return the number of fields, or None if the quoting is malformed or the input has only blank lines."""
    is_valid = _FILLED_LINE.search(record) and _SOUND_RECORD.fullmatch(record)
    return _QUOTED_TEXT.sub(b"", record).count(b",") + 1 if is_valid else None


def _scan_block(
    file: BinaryIO, start: int, lines: bytes, width: int | None, starts_in_quotes: bool
) -> dict:
    """Return a block's first record offset, final quote state, count of records starting in it and whether any is valid."""
    first_record_offset = start + (
        len(_read_to_record_end(io.BytesIO(lines), is_open=True))
        if starts_in_quotes
        else 0
    )
    file.seek(first_record_offset)
    has_records = False
    while width and not has_records and file.tell() < start + len(lines):
        has_records = _count_fields(_read_to_record_end(file, is_open=False)) == width
    return {
        "start": first_record_offset,
        "ends_open": int(_ends_inside_quotes(lines, starts_in_quotes)),
        "lines": len(
            _FILLED_LINE.findall(
                _QUOTED_TEXT.sub(b"x", lines[first_record_offset - start :])
            )
        ),
        "has_records": has_records,
    }


def _scan_blocks(
    batches: Iterable[pa.RecordBatch], opener: Opener
) -> Iterator[pa.RecordBatch]:
    """Scan each block for both initial quote states, skipping blocks in which no line after the header starts."""
    get_store = cache(FileStore)
    for block in (block for batch in batches for block in batch.to_pylist()):
        with io.BufferedReader(
            opener(get_store(block["store"]), block["relative_path"])
        ) as file:
            width, header_end = _count_fields(_read_header(file)), file.tell()
            start, end = (
                max(_find_next_line_start(file, block.pop(bound)), header_end)
                for bound in ("start", "end")
            )
            file.seek(start)
            if lines := file.read(end - start):
                unquoted_scan, quoted_scan = (
                    _scan_block(file, start, lines, width, starts_in_quotes)
                    for starts_in_quotes in (False, True)
                )
                block |= {
                    "line_start": start,
                    "closed": unquoted_scan,
                    "open": quoted_scan,
                }
                yield pa.RecordBatch.from_pylist([block], _BLOCKS)


def _compute_part_bounds(
    files: DataFrame, part_bytes: int, num_tasks: int, opener: Opener = FileStore.open
) -> DataFrame:
    """Return each file's numbered parts with ``start``, ``end``, ``lines_before`` and a file-level ``has_records`` flag.

    A block either resets the quote state (its final state does not depend on its initial one), preserves it, or flips
    it. The state after a block is therefore the state at the last reset, inverted once for each flip since.
    """
    block_starts = F.explode(
        F.sequence(F.lit(0), F.col("length"), F.lit(part_bytes))
    ).alias("start")
    blocks = (
        files.select(*_FILE, "length", block_starts)
        .withColumn("end", F.least(F.col("start") + part_bytes, "length"))
        .repartition(num_tasks, "relative_path", "start")
        .mapInArrow(partial(_scan_blocks, opener=opener), from_arrow_schema(_BLOCKS))
    )
    file_window = Window.partitionBy(*_FILE)
    ordered_window = file_window.orderBy("line_start")
    flip_count = F.col("flips")
    end_state_if_closed = F.col("closed.ends_open")
    end_state_if_open = F.col("open.ends_open")
    base_state = F.last(
        F.when(
            end_state_if_closed == end_state_if_open, end_state_if_closed - flip_count
        ),
        ignorenulls=True,
    ).over(ordered_window)
    starts_in_quotes = F.lag("is_open_after", default=False).over(ordered_window)
    return (
        blocks.withColumn(
            "flips",
            F.count_if(end_state_if_closed > end_state_if_open).over(ordered_window),
        )
        .withColumn(
            "is_open_after", (F.coalesce(base_state, F.lit(0)) + flip_count) % 2 == 1
        )
        .withColumn(
            "outcome",
            F.when(starts_in_quotes, F.col("open")).otherwise(F.col("closed")),
        )
        .where("outcome.lines > 0")
        .select(
            *_FILE,
            F.row_number().over(ordered_window).alias("part"),
            "outcome.start",
            F.coalesce(F.lead("outcome.start").over(ordered_window), "length").alias(
                "end"
            ),
            (
                F.sum("outcome.lines").over(ordered_window) - F.col("outcome.lines")
            ).alias("lines_before"),
            F.max("outcome.has_records").over(file_window).alias("has_records"),
        )
    )


def _get_task_count_and_max_length(
    files: DataFrame, part_bytes: int
) -> tuple[int, int]:
    """Return a task count that limits the number of parts per task, and the length of the largest file."""
    total_bytes, max_length = (
        files.agg(F.sum(F.col("length") + _OPENING_COST_BYTES), F.max("length"))
        .fillna(0)
        .first()
    )
    parallelism = min(
        total_bytes // min(part_bytes, MEGABYTE),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        max(
            1,
            parallelism,
            total_bytes // (_MOST_PARTS_PER_TASK * part_bytes + _OPENING_COST_BYTES),
        ),
        max_length,
    )


def _read_part_content(raw_file: BinaryIO, start: int, end: int) -> bytes:
    with io.BufferedReader(raw_file) as file:
        header = _read_header(file) if start else b""
        file.seek(start)
        return header + file.read(end - start)


def _add_contents(
    batches: Iterable[pa.RecordBatch], batch_bytes: int, opener: Opener
) -> Iterator[pa.RecordBatch]:
    get_store = cache(FileStore)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for parts_read, part in enumerate(
            batch.select([*_FILE, "start", "end"]).to_pylist(), 1
        ):
            file = opener(get_store(part["store"]), part["relative_path"])
            contents.append(_read_part_content(file, part["start"], part["end"]))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= batch_bytes or parts_read == len(batch):
                yield batch[parts_read - len(contents) : parts_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def read_parts(files: DataFrame, opener: Opener = FileStore.open) -> DataFrame:
    """Read the ``content`` of listed files of any size, in parts of about ``PART_BYTES``, for ``split_files``.

    Only files that need multiple parts are scanned for boundaries. Content is read last, so it is never shuffled.
    """
    num_tasks, max_length = _get_task_count_and_max_length(files, PART_BYTES)
    if max_length <= PART_BYTES:
        parts = files.withColumns(
            dict.fromkeys(("start", "end", "lines_before", "has_records"), F.lit(None))
        )
    else:
        bounds = _compute_part_bounds(
            files.where(F.col("length") > PART_BYTES), PART_BYTES, num_tasks, opener
        )
        parts = files.join(scratch.save(bounds.drop("part")), _FILE, "left")
    whole_file_defaults = {
        "start": F.lit(0),
        "end": F.col("length"),
        "lines_before": F.lit(0),
        "has_records": F.lit(False),
    }
    parts = parts.withColumns(
        {name: F.coalesce(name, value) for name, value in whole_file_defaults.items()}
    )
    output_schema = parts.withColumn("content", F.lit(None).cast("binary")).schema
    repartitioned = parts.repartition(num_tasks, "relative_path", "start")
    parts_with_content = repartitioned.mapInArrow(
        partial(_add_contents, batch_bytes=PART_BYTES, opener=opener), output_schema
    )
    return parts_with_content.drop("store", "length", "start", "end")


def _copy_parts(
    batches: Iterable[pa.RecordBatch], source: FileStore, target: FileStore
) -> Iterator[pa.RecordBatch]:
    for path, part, start, end in (
        bounds.values() for batch in batches for bounds in batch.to_pylist()
    ):
        part_path = posixpath.join(
            posixpath.dirname(path), f"part-{part:06}", posixpath.basename(path)
        )
        with target.create(part_path) as output_file:
            size = output_file.write(_read_part_content(source.open(path), start, end))
        part_metadata = {
            "source_path": path,
            "part": part,
            "part_path": part_path,
            "size_bytes": size,
        }
        yield pa.RecordBatch.from_pylist([part_metadata])


def split_csv_files(
    spark: SparkSession,
    source: str,
    target: str,
    part_bytes: int = PART_BYTES,
    pattern: str = "*.csv",
) -> DataFrame:
    """Copy each CSV file under ``source`` to ``target`` in parts of about ``part_bytes``, and return one row per part.

    ``drop/orders.csv`` becomes ``drop/part-000001/orders.csv`` and so on, for tools that read a file in one task; this
    package's loads do not need it. ``target`` must be empty, as stale parts from a longer file would also be read.
    """
    if filesystem.list_directory(spark, target):
        raise JobError(f"The folder {target} for the parts is not empty.")
    copy_parts = partial(
        _copy_parts,
        source=FileStore.at(spark, source),
        target=FileStore.at(spark, target),
    )
    files = list_files(spark, source, pattern)
    num_tasks, _ = _get_task_count_and_max_length(files, part_bytes)
    bounds = files.join(
        _compute_part_bounds(files, part_bytes, num_tasks), _FILE, "left"
    ).selectExpr(
        "relative_path",
        "nvl(part, 1) AS part",
        "nvl(start, 0) AS start",
        "nvl(end, length) AS end",
    )
    return scratch.save(
        bounds.repartition(num_tasks, "relative_path", "part").mapInArrow(
            copy_parts, _PARTS
        )
    )
