"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans import models
from martwright.sources.tables import read_tables


def read_model_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "shop_orders", "shop_customers")


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.build_purchases(*read_model_sources(spark, data_dir))
