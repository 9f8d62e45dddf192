"""Queries that run each streaming job until all available source files are processed."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans import geography_refresh, shop_files
from martwright.sinks.warehouse import BATCH_COLUMN, Warehouse
from martwright.streaming import launch, orders, weather


def _after(job: str, spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    launch.start(job, data_dir, warehouse).awaitTermination()
    return warehouse


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested path with its target table, arrival and loaded row count.

    Files are ingested as they land, exactly once per path, with the ledger as the only state.
    """
    return shop_files.audit_ledger(_after("file-ingest", spark, data_dir)).drop(
        "load_run"
    )


def stream_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid weather responses as flattened records.

    Each response is appended once on arrival, either to this table or to the quarantine table.
    """
    return (
        _after("weather-load", spark, data_dir)
        .read(weather.RECORDS_TABLE)
        .drop(BATCH_COLUMN)
    )


def stream_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather reading for each city.

    A late-arriving reading never overwrites a newer one.
    """
    latest_df = _after("weather-latest", spark, data_dir).read(weather.LATEST_TABLE)
    return latest_df.select(
        "city_id", "response_id", "city", "observed_at", "temperature", "humidity"
    )


def stream_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly weather aggregates per city.

    Duplicates are counted once. Corrections and late-arriving readings update the affected hours.
    """
    return _after("weather-hourly", spark, data_dir).read(weather.HOURLY_TABLE)


def stream_weather_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages, defined as bursts of two or more invalid responses for a city.

    A single invalid response is noise; several within 30 minutes of each other indicate that the feed is down.
    """
    return weather.read_outages(_after("weather-outages", spark, data_dir))


def stream_fact_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geography fact, maintained incrementally from the orders stream.

    Distinct counts remain exact: an ID that appears in multiple batches is counted once.
    """
    return geography_refresh.read_fact(
        _after("fact-geography", spark, data_dir), orders.GEOGRAPHY_TABLE
    )


def stream_order_review_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders matched to reviews answered within 60 days, including orders with no match.

    Either side may arrive late. An order is listed as unreviewed only until its review arrives.
    """
    return _after("order-review-match", spark, data_dir).read(orders.MATCHES_TABLE)
