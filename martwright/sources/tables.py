"""Read source tables stored as ``NAME.parquet`` (a file or a directory) under one directory."""

from pyspark.sql import DataFrame, SparkSession

from martwright import filesystem
from martwright.errors import MissingInputError


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = table_path(folder, name)
    if not filesystem.exists(spark, path):
        raise MissingInputError(
            f"Source table {name} is missing: there is nothing at {path}."
        )
    return spark.read.parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream, oldest file first. Without a limit, each micro-batch includes all new files."""
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, name)
    # The file source requires a directory or a glob, so a single-file table uses a glob that matches only that file.
    return reader.parquet(
        table_path(folder, "{" + name + "}")
        if filesystem.is_file(spark, path)
        else path
    )
