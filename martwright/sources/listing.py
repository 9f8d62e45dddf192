"""List files recursively using the file system directly.

Spark's built-in listing skips empty files and any path with a name that starts with ``_`` or ``.``, and it collects
every file in one process. This module skips nothing by default and lists subdirectories in Spark tasks.
"""

import re
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from martwright import filesystem, scratch
from martwright.errors import MissingInputError
from martwright.sinks.files import FileStore

_LISTING_SCHEMA = pa.schema(
    {
        "store": pa.string(),
        "relative_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "length": pa.int64(),
    }
)


def _list_entries(
    store: FileStore, folder: str, recursive: bool, pattern: str, exclude: str | None
) -> pa.RecordBatch:
    """List a directory's matching files and, unless ``recursive``, its subdirectories, which have a null length."""
    entries = []
    for path, info in store.list(folder, recursive):
        is_match = (
            not recursive
            if info.type == fs.FileType.Directory
            else fnmatchcase(info.base_name, pattern)
        )
        if is_match and not (exclude and re.search(exclude, path)):
            entries.append(
                (
                    store.uri,
                    path,
                    (info.mtime_ns or 0) // 1000,
                    info.size if info.is_file else None,
                )
            )
    return pa.RecordBatch.from_pylist(
        [dict(zip(_LISTING_SCHEMA.names, entry)) for entry in entries], _LISTING_SCHEMA
    )


def _expand_directories(
    batches: Iterable[pa.RecordBatch], **listing
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(batch["length"].is_valid()).cast(_LISTING_SCHEMA)
        for folder in (
            batch["relative_path"].filter(batch["length"].is_null()).to_pylist()
        ):
            yield _list_entries(folder=folder, **listing)


def list_files(
    spark: SparkSession, root: str, pattern: str = "*", exclude: str | None = None
) -> DataFrame:
    """Return each file's ``store`` (root URI for ``FileStore``), ``relative_path``, ``modified_at`` (UTC) and ``length``.

    A file is included if its name matches the glob ``pattern`` and the regular expression ``exclude`` is not found in
    its relative path. The listing is computed once, eagerly, without opening any file.
    """
    if not filesystem.exists(spark, root) or filesystem.is_file(spark, root):
        raise MissingInputError(f"There is no folder at {root}.")
    listing_options = {
        "store": FileStore.at(spark, root),
        "pattern": pattern,
        "exclude": exclude,
    }
    root_entries = _list_entries(folder="", recursive=False, **listing_options)
    entries = spark.createDataFrame(pa.Table.from_batches([root_entries]))
    if not root_entries["length"].null_count:
        return entries
    return scratch.save(
        entries.mapInArrow(
            partial(_expand_directories, recursive=False, **listing_options),
            entries.schema,
        )
        .repartition(spark.sparkContext.defaultParallelism, "relative_path")
        .mapInArrow(
            partial(_expand_directories, recursive=True, **listing_options),
            entries.schema,
        )
    )


def list_files_at_path(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Like ``list_files``, but ``path`` may also be a single file, which is listed regardless of ``pattern``."""
    if not filesystem.is_file(spark, path):
        return list_files(spark, path, pattern)
    folder, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    return list_files(spark, f"{folder}/", exclude=rf"\A(?!{re.escape(name)}\Z)")
