"""Cluster coordinates into delivery zones that do not depend on how city names are spelled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.plans.places import get_valid_points
from martwright.session import cached, create_report_df

_ZONE_COLUMNS = "zone int, centre_lat double, centre_lng double, point_count bigint"


def _nearest_centroid(centroids: list[tuple[float, float]]) -> Column:
    """Return the 1-based index of the nearest centroid, breaking ties by lowest index."""
    distances = ", ".join(
        f"pow(lat - {lat!r}D, 2) + pow(lng - {lng!r}D, 2)" for lat, lng in centroids
    )
    return F.expr(f"array_position(array({distances}), array_min(array({distances})))")


def _compute_centroids(points: DataFrame, group_key: Column) -> DataFrame:
    return points.groupBy(group_key.alias("name")).agg(
        F.avg("lat"), F.avg("lng"), F.count("*").alias("points")
    )


def cluster_delivery_zones(
    geolocation: DataFrame, zone_count: int = 8, iterations: int = 10
) -> DataFrame:
    """Return each zone's centroid and point count using k-means in degrees, seeded from the states with most points.

    Spark's k-means accepts no initial centroids and may stop early, so its zones would not be reproducible. Each
    iteration here is one aggregation over the cached points, and only the centroids are collected to the driver.
    """
    points = get_valid_points(geolocation)
    state_centroids = _compute_centroids(
        points.dropna(subset=["state_code"]), F.col("state_code")
    ).orderBy(F.desc("points"), "name")
    centroids = [
        (lat, lng) for _, lat, lng, _ in state_centroids.limit(zone_count).collect()
    ]
    sizes = {}
    with cached(points.select("lat", "lng")) as coordinates:
        for _ in range(iterations if centroids else 0):
            sizes = {}
            for zone, lat, lng, size in _compute_centroids(
                coordinates, _nearest_centroid(centroids)
            ).collect():
                centroids[zone - 1], sizes[zone] = (lat, lng), size
    rows = [
        (zone, lat, lng, sizes.get(zone, 0))
        for zone, (lat, lng) in enumerate(centroids, start=1)
    ]
    return create_report_df(geolocation.sparkSession, rows, _ZONE_COLUMNS)
