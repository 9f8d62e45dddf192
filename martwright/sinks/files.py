"""Write files with custom names and binary content from executors. Spark's built-in writers only produce part files."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property, partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from martwright import filesystem, scratch

# Safe replacements for path segments that would allow path traversal outside the target directory.
_ESCAPED_SEGMENTS = {"": "%", "..": "%2E%2E"}


class FileStore:
    """A directory on shared storage that Spark tasks can read from and write to."""

    def __init__(self, uri: str):
        self.uri = uri

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "FileStore":
        """Create a store by resolving ``folder`` through Spark and converting it to an Arrow-compatible URI."""
        return cls(
            quote(filesystem.qualify_path(spark, folder), safe="/:@").replace(
                "s3a://", "s3://", 1
            )
        )

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def list(self, folder: str, recursive: bool) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the relative path and metadata of each entry in ``folder``. An empty string lists the store root."""
        arrow_fs, root = self._location
        prefix = f"{root.rstrip('/')}/"
        for info in arrow_fs.get_file_info(
            fs.FileSelector(prefix + folder, recursive=recursive)
        ):
            yield info.path.removeprefix(prefix), info

    def open(self, relative_path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        arrow_fs, root = self._location
        return arrow_fs.open_input_file(f"{root}/{relative_path}")

    @contextmanager
    def create(self, relative_path: str) -> Iterator[pa.NativeFile]:
        """Open a temp file for writing and rename it on success, so failed or retried tasks never expose partial files."""
        arrow_fs, root = self._location
        *dir_segments, file_name = (
            _ESCAPED_SEGMENTS.get(segment, segment)
            for segment in relative_path.split("/")
        )
        parent_dir = "/".join(
            [root, *(segment for segment in dir_segments if segment != ".")]
        )
        arrow_fs.create_dir(parent_dir)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        with arrow_fs.open_output_stream(temp_path, compression=None) as file:
            yield file
        arrow_fs.move(temp_path, f"{parent_dir}/{file_name}")


def _store_batches(
    batches: Iterable[pa.RecordBatch], store: FileStore, path: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for relative_path, content in zip(batch[path].to_pylist(), batch["content"]):
            with store.create(relative_path) as file:
                file.write(content.as_buffer())
        yield batch.drop_columns("content")


def write_files(files_df: DataFrame, path: str, target: str) -> DataFrame:
    """Write each row's ``content`` under ``target`` at the relative path in column ``path``. Return the other columns."""
    store = FileStore.at(files_df.sparkSession, target)
    return scratch.save(
        files_df.mapInArrow(
            partial(_store_batches, store=store, path=path),
            files_df.drop("content").schema,
        )
    )
