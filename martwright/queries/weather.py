"""Batch jobs and marts for the weather feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import scratch
from martwright.plans import weather_loads, weather_marts, weather_replies
from martwright.queries.inputs import read_model_sources
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_table


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_replies.get_valid_readings(
        weather_replies.parse_responses(_read_responses(spark, data_dir))
    )


def weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the weather table with the valid responses, staged as CSV, and return it.

    The CSV is retained for other tools. Invalid responses are quarantined instead of failing the job.
    """
    warehouse = Warehouse.temporary(spark)
    weather_loads.load_responses(
        _read_responses(spark, data_dir),
        scratch.new_folder(spark, "weather_csv"),
        warehouse,
    )
    return warehouse.table(weather_loads.WEATHER_TABLE).read()


def weather_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the weather table from the landed weather files and return it.

    Source timestamps have varying offsets and are normalized to UTC.
    """
    warehouse = Warehouse.temporary(spark)
    weather_loads.load_delivered_csv(
        read_table(spark, data_dir, "landed_files"), warehouse
    )
    return warehouse.table(weather_loads.WEATHER_TABLE).read()


def weather_records_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid response into a typed, nested record.

    Retains all fields for other consumers, whereas the weather table stores only five.
    """
    return weather_replies.parse_typed_records(_read_responses(spark, data_dir))


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and report their missing and mistyped fields.

    A sudden spike in failures for one field indicates upstream schema drift.
    """
    warehouse = Warehouse.temporary(spark)
    weather_loads.quarantine_responses(_read_responses(spark, data_dir), warehouse)
    quarantine_df = warehouse.table(weather_loads.QUARANTINE_TABLE).read()
    return quarantine_df.select(
        "response_id", "reason", "missing_fields", "mistyped_fields"
    )


def weather_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert responses into the weather history, one batch per fetch year, and return the history.

    The table has one row per city and observation, so duplicates are dropped and corrections replace earlier values.
    """
    warehouse = Warehouse.temporary(spark)
    responses_df = _read_responses(spark, data_dir)
    years = sorted(
        row.year
        for row in responses_df.select(F.year("fetched_at").alias("year"))
        .distinct()
        .collect()
    )
    for year in years or [1970]:
        # A range filter on the raw column allows predicate pushdown; filtering on year(fetched_at) would not.
        start, end = (
            F.expr(f"make_timestamp_ntz({boundary_year}, 1, 1, 0, 0, 0)")
            for boundary_year in (year, year + 1)
        )
        batch_df = responses_df.where(
            (F.col("fetched_at") >= start) & (F.col("fetched_at") < end)
        )
        weather_loads.merge_history(batch_df, warehouse, batch=year)
    return (
        warehouse.read(weather_loads.HISTORY_TABLE)
        .select(*weather_loads.HISTORY_COLUMNS)
        .drop("fetched_at")
    )


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the weather by city and local date.

    Readings are deduplicated to their latest version, so each counts once regardless of polling frequency.
    """
    return weather_marts.summarize_daily(_readings(spark, data_dir))


def orders_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the weather in the customer's city as of the purchase time.

    Includes the reading's age so that stale readings can be filtered out when analyzing sales against weather.
    """
    return weather_marts.join_orders_with_weather(
        *read_model_sources(spark, data_dir), _readings(spark, data_dir)
    )
