"""Free-text reviews: encoding repair and CSV export and import."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.encoding import repair_garbling
from martwright.operators.cleaning import select_by_name
from martwright.operators.sizing import with_columns_once
from martwright.plans.shop_tables import REVIEW_COLUMNS
from martwright.sinks.csv_files import write_csv
from martwright.sources.csv_files import read_csv


def repair_message_encoding(reviews: DataFrame) -> DataFrame:
    """Repair each ``message`` that was incorrectly decoded as ISO-8859-1, and count the ``repairs`` applied."""
    repaired_df = with_columns_once(
        reviews, repaired=repair_garbling(F.col("review_comment_message"))
    )
    return repaired_df.select(
        "review_id",
        "order_id",
        F.col("repaired.text").alias("message"),
        "repaired.repairs",
    )


def export_reviews(reviews: DataFrame, folder: str) -> int:
    """Overwrite ``folder`` with the reviews as CSV and return the row count."""
    return write_csv(
        select_by_name(reviews, REVIEW_COLUMNS, "The reviews source"), folder
    )


def read_exported_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``export_reviews`` and restore its column types.

    All values round-trip except empty strings, which are read as null.
    """
    return read_csv(spark, folder, REVIEW_COLUMNS).withColumn(
        "review_score", F.col("review_score").cast("bigint")
    )
