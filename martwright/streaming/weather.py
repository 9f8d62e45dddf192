"""Incrementally update the weather tables from a stream of raw API responses."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.times import format_period
from martwright.operators.picking import get_max_row_per_key
from martwright.operators.timelines import build_event_spans, merge_spans
from martwright.plans import weather_loads, weather_marts, weather_replies
from martwright.session import cached
from martwright.sinks.keyed_log import KeyedLog, KeyedTable
from martwright.sinks.warehouse import PERIOD_COLUMN, Warehouse
from martwright.streaming.batches import for_each_batch

RECORDS_TABLE = "weather_records"
RECORDS_QUARANTINE_TABLE = "weather_records_quarantine"
LATEST_TABLE = "weather_latest"
HOURLY_TABLE = "weather_hourly"
HOURLY_QUARANTINE_TABLE = "weather_hourly_quarantine"
OUTAGES_TABLE = "weather_outages"


def load_records(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each response exactly once: flattened to the records table if valid, otherwise raw to the quarantine table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(weather_replies.parse_responses(batch_df)) as parsed_df:
            float_casts = {
                name: F.col(name).cast("float") for name in ("temperature", "humidity")
            }
            warehouse.batch_table(RECORDS_TABLE).write(
                weather_replies.to_flat_records(parsed_df).withColumns(float_casts),
                batch_id,
            )
            warehouse.batch_table(RECORDS_QUARANTINE_TABLE).write(
                weather_replies.get_rejected_responses(parsed_df), batch_id
            )

    return for_each_batch(responses, process_batch, warehouse, RECORDS_TABLE, every)


def keep_latest(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest reading for each city by observation time; a late reading never overwrites a newer one."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table = warehouse.table(LATEST_TABLE)
        readings = weather_replies.get_valid_readings(
            weather_replies.parse_responses(batch_df)
        ).select(*weather_loads.HISTORY_COLUMNS)
        if table.exists():
            readings = readings.unionByName(table.read())
        table.replace(
            get_max_row_per_key(
                readings, ["city_id"], ["observed_at", *weather_loads.FETCH_ORDER]
            )
        )

    return for_each_batch(responses, upsert_batch, warehouse, LATEST_TABLE, every)


def keep_hourly(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly temperature and humidity aggregates per city, using only the latest version of each reading.

    A correction can lower a maximum, which a running aggregate cannot handle. Readings are therefore logged by city and
    hour, and each micro-batch recomputes only the affected hours.
    """
    key_columns = ["city_id", "hour_start"]
    log = KeyedLog(warehouse, f"{HOURLY_TABLE}_readings", key_columns)
    table = KeyedTable(warehouse, HOURLY_TABLE, key_columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(weather_replies.parse_responses(batch_df)) as parsed_df:
            warehouse.batch_table(HOURLY_QUARANTINE_TABLE).write(
                weather_replies.get_rejected_responses(parsed_df), batch_id
            )
            readings = weather_replies.get_valid_readings(parsed_df)
            log.append(
                readings.select(
                    *weather_loads.HISTORY_COLUMNS, weather_marts.hour_start()
                ),
                batch_id,
            )
        latest_readings = weather_loads.deduplicate_readings(
            log.look_up(log.batch(batch_id)).drop("hour_start")
        )
        table.append(weather_marts.summarize_hourly(latest_readings), batch_id)

    return for_each_batch(responses, process_batch, warehouse, HOURLY_TABLE, every)


def watch_outages(
    responses: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    max_gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain a table of failure sessions per city, grouping invalid responses that are at most ``max_gap`` apart.

    A session is stored from its first failure and extended as batches are merged, so open sessions are visible and a
    late failure can merge two sessions. Only the monthly partitions that the batch can affect are rewritten.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        failures = weather_replies.get_rejected_responses(
            weather_replies.parse_responses(batch_df)
        )
        metadata_columns = {
            "last_batch": F.lit(batch_id).cast("bigint"),
            PERIOD_COLUMN: format_period(F.col("last_at")),
        }
        table = warehouse.period_table(OUTAGES_TABLE)
        with cached(
            build_event_spans(failures, "requested_city", "fetched_at", max_gap)
        ) as spans:
            existing_df = table.begin_update(spans.withColumns(metadata_columns).schema)
            earliest_period = spans.agg(
                F.min(format_period(F.col("first_at") - F.lit(max_gap)))
            ).first()[0]
            if earliest_period is None:
                return
            affected_periods = [
                period for period in table.periods() if period >= earliest_period
            ]
            existing_df = existing_df.where(F.col(PERIOD_COLUMN).isin(affected_periods))
            if existing_df.where(F.col("last_batch") >= batch_id).isEmpty():
                merged_spans = merge_spans(
                    spans.unionByName(existing_df.select(spans.columns)),
                    "requested_city",
                    max_gap,
                )
                table.finish_update(
                    merged_spans.withColumns(metadata_columns), affected_periods
                )

    return for_each_batch(responses, process_batch, warehouse, OUTAGES_TABLE, every)


def read_outages(warehouse: Warehouse, min_failures: int = 2) -> DataFrame:
    """Return the outages: stored failure sessions with at least ``min_failures`` failures."""
    return (
        warehouse.period_table(OUTAGES_TABLE)
        .read()
        .where(F.col("events") >= min_failures)
        .select("requested_city", "first_at", "last_at", "events")
        .toDF("requested_city", "first_failure_at", "last_failure_at", "failures")
    )
