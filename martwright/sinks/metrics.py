"""Collect row counts during writes, without a second pass over the data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F


def write_with_row_count(
    df: DataFrame, write_fn: Callable[[DataFrameWriter], None]
) -> int:
    """Call ``write_fn`` with the writer for ``df`` and return the number of rows written."""
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("rows")).write)
    return observation.get["rows"]
