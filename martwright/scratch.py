"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from martwright import filesystem
from martwright.errors import JobError

_active_scratch: ContextVar["Scratch | None"] = ContextVar("running_job", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise JobError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path inside the cluster's ``spark.checkpoint.dir``."""
    return f"{_get_shared_root(spark)}/{prefix}_{uuid.uuid4().hex}"


def _write_and_read(
    rows: DataFrame, folder: str, *partition_by: str, **options
) -> DataFrame:
    rows.write.partitionBy(*partition_by).options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def save(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate DataFrame to truncate its lineage. Outside a ``job``, the files are retained."""
    if active_scratch := _active_scratch.get():
        return active_scratch.save(rows)
    return _write_and_read(rows, new_folder(rows.sparkSession, "saved"))


class Scratch:
    """Context manager for a job's temporary directory of intermediate results, allocated on entry and deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> "Scratch":
        self._folder = new_folder(self._spark, "scratch")
        return self

    def new_folder(self) -> str:
        """Return a unique path that is cleaned up when the context exits."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def save(self, rows: DataFrame, *partition_by: str, **options) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the written files."""
        return _write_and_read(rows, self.new_folder(), *partition_by, **options)

    def __exit__(self, *exc_info) -> None:
        filesystem.remove_temp_directory(self._spark, self._folder)


@contextmanager
def job(spark: SparkSession) -> Iterator[Scratch]:
    """Activate a ``Scratch`` for a job that writes its results to tables. All ``save`` output is deleted on exit."""
    with Scratch(spark) as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield scratch
        finally:
            _active_scratch.reset(token)
