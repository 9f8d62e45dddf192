"""Queries that load and summarize passenger lists."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans import passengers
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_table


def passenger_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed records from all landed passenger files that have the four required columns.

    Column order may vary between files. A file that is missing a required column is rejected entirely.
    """
    warehouse = Warehouse.temporary(spark)
    passengers.load_files(read_table(spark, data_dir, "landed_files"), warehouse)
    return warehouse.table(passengers.PASSENGERS_TABLE).read()


def passenger_survival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by sex and age band.

    Missing ages get a separate band, because imputing them would inflate the band containing the mean.
    """
    return passengers.summarize_survival(read_table(spark, data_dir, "passengers"))
