"""Geographic dimensions: one location per zip prefix and one canonical name per city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.geo import is_valid_coordinate
from martwright.functions.numbers import parse_zip_prefix
from martwright.functions.text import spelling_key
from martwright.operators.medians import exact_median
from martwright.operators.picking import most_frequent
from martwright.operators.profiling import union_all
from martwright.operators.sizing import with_columns_once

# About 100 metres: splits even a small zip prefix into many buckets, with at most about 360,000 per axis.
_MEDIAN_BUCKET_DEGREES = 0.001


def get_valid_points(geolocation: DataFrame) -> DataFrame:
    """Return rows with valid coordinates as ``zip_text``, ``lat``, ``lng``, ``city`` and ``state_code``."""
    aliases = {
        "zip_code_prefix": "zip_text",
        "lat": "lat",
        "lng": "lng",
        "city": "city",
        "state": "state_code",
    }
    points = geolocation.select(
        *(
            F.col(f"geolocation_{source}").alias(alias)
            for source, alias in aliases.items()
        )
    )
    return points.where(is_valid_coordinate(F.col("lat"), F.col("lng")))


def _points_with_zip(geolocation: DataFrame) -> DataFrame:
    return with_columns_once(
        get_valid_points(geolocation), zip=parse_zip_prefix("zip_text")
    ).where(F.isnotnull("zip"))


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute the ``position`` of each ``zip`` as the mean of its distinct points."""
    points = _points_with_zip(geolocation).select("zip", "lat", "lng").distinct()
    return points.groupBy("zip").agg(
        F.struct(F.avg("lat").alias("lat"), F.avg("lng").alias("lng")).alias("position")
    )


def build_zip_locations(geolocation: DataFrame) -> DataFrame:
    """Build one row per zip prefix with its most frequent city and the median coordinates of its distinct points.

    Medians keep the location robust to outliers.
    """
    points = _points_with_zip(geolocation)
    axes = ["lat", "lng"]
    coordinates = (
        points.select("zip", *axes).distinct().unpivot("zip", axes, "axis", "degrees")
    )
    medians = (
        exact_median(coordinates, ["zip", "axis"], "degrees", _MEDIAN_BUCKET_DEGREES)
        .groupBy("zip", F.col("row_count").alias("point_count"))
        .agg(
            *(
                F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
                    f"median_{axis}"
                )
                for axis in axes
            )
        )
    )
    top_cities = (
        points.dropna(subset=["state_code", "city"])
        .groupBy("zip", "state_code", "city")
        .count()
        .groupBy("zip")
        .agg(most_frequent(F.col("count"), "state_code", "city").alias("usual"))
    )
    locations = medians.join(top_cities, "zip", "left").select(
        *medians.columns, "usual.state_code", "usual.city"
    )
    return locations.withColumnRenamed("zip", "zip_code_prefix")


def standardize_city_names(
    customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Map each city name to its most frequent variant in the same state, ignoring case, accents and spacing."""
    sources = {"customer": customers, "seller": sellers, "geolocation": geolocation}
    raw_cities = union_all(
        df.select(
            F.col(f"{prefix}_state").alias("state_code"),
            F.col(f"{prefix}_city").alias("raw_city"),
        )
        for prefix, df in sources.items()
    )
    city_window = Window.partitionBy("state_code", "city_key")
    return (
        raw_cities.dropna()
        .groupBy("state_code", "raw_city")
        .agg(F.count("*").alias("row_count"))
        .withColumn("city_key", spelling_key(F.col("raw_city")))
        .withColumn(
            "standard_city",
            most_frequent(F.col("row_count"), "raw_city").over(city_window)["raw_city"],
        )
    )
