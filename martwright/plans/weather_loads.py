"""Batch jobs that load weather API responses into tables: ingest, quarantine, overwrite and merge."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from martwright.errors import (
    EmptyInputError,
    JobError,
    MissingInputError,
    UnreadableValueError,
)
from martwright.functions.encoding import UTF_8
from martwright.functions.numbers import plain_float
from martwright.functions.text import null_if_missing
from martwright.functions.times import parse_iso_instant, format_period
from martwright.operators.cleaning import (
    convert_columns,
    require_rows,
    upper_case_columns,
)
from martwright.operators.picking import get_max_row_per_key
from martwright.plans import weather_replies
from martwright.session import cached
from martwright.sinks.csv_files import write_csv
from martwright.sinks.quarantine import raise_if_malformed, set_aside
from martwright.sinks.warehouse import PERIOD_COLUMN, Warehouse, periods_of
from martwright.sources import csv_content
from martwright.sources.csv_files import read_csv
from martwright.sources.deliveries import Feed
from martwright.sources.weather_service import WeatherService, fetch_responses

log = logging.getLogger(__name__)

CSV_COLUMNS = ("city", "temperature", "humidity", "weather_description", "timestamp")

RESPONSES_TABLE = "weather_responses"
WEATHER_TABLE = "TBL_WEATHER"
QUARANTINE_TABLE = "weather_quarantine"
MALFORMED_TABLE = "weather_malformed_records"
HISTORY_TABLE = "weather_history"
HISTORY_QUARANTINE_TABLE = "weather_history_quarantine"
WEATHER_FEED = Feed({"weather.csv": WEATHER_TABLE}, UTF_8)

READING_KEY = ("city_id", "observed_at")
FETCH_ORDER = ("fetched_at", "response_id")
HISTORY_COLUMNS = (
    *READING_KEY,
    "response_id",
    "city",
    "temperature",
    "humidity",
    "fetched_at",
)


class ResponseCounts(NamedTuple):
    valid: int
    invalid: int


def ingest_responses(
    cities: DataFrame, service: WeatherService, warehouse: Warehouse
) -> int:
    """Call the service once per city, append the raw responses as a new batch and return the row count."""
    responses_table = warehouse.batch_table(RESPONSES_TABLE)
    return responses_table.write(
        fetch_responses(cities, service), (responses_table.last_batch() or 0) + 1
    )


def quarantine_responses(responses: DataFrame, warehouse: Warehouse) -> ResponseCounts:
    """Overwrite the quarantine table with invalid responses, counting valid and invalid rows in the same pass."""
    observation = Observation()
    parsed = weather_replies.parse_responses(responses).observe(
        observation, F.count_if("is_valid").alias("valid")
    )
    invalid_count = warehouse.table(QUARANTINE_TABLE).replace(
        weather_replies.get_rejected_responses(parsed)
    )
    counts = ResponseCounts(observation.get.get("valid", 0), invalid_count)
    log.info("%d replies are valid and %d are not", *counts)
    return counts


def _cast_and_replace_table(
    records: DataFrame,
    to_float: Callable[[Column], Column],
    warehouse: Warehouse,
    table: str,
    strict: bool,
) -> int:
    normalized = records.select(
        *(null_if_missing(F.col(name)).alias(name) for name in CSV_COLUMNS)
    )
    parsers = {
        "temperature": to_float,
        "humidity": to_float,
        "timestamp": parse_iso_instant,
    }
    typed = convert_columns(
        normalized,
        {name: parse(F.col(name)) for name, parse in parsers.items()},
        strict,
    )
    return warehouse.table(table).replace(upper_case_columns(typed))


def _parse_spark_float(text: Column) -> Column:
    """Parse a float written by Spark, which uses scientific notation for very large and very small values."""
    return text.try_cast("double").cast("float")


def load_csv_folder(
    folder: str, warehouse: Warehouse, table: str = WEATHER_TABLE
) -> int:
    """Overwrite the weather table with the CSV written by ``load_responses``. Raises if the CSV is missing or empty."""
    records = require_rows(
        read_csv(warehouse.spark, folder, CSV_COLUMNS), f"The CSV at {folder}"
    )
    return _cast_and_replace_table(
        records, _parse_spark_float, warehouse, table, strict=False
    )


def load_responses(
    responses: DataFrame,
    csv_folder: str,
    warehouse: Warehouse,
    table: str = WEATHER_TABLE,
    strict: bool = False,
) -> ResponseCounts:
    """Validate and flatten raw responses, write them as CSV, and overwrite the weather table from that CSV.

    Invalid responses are quarantined; with ``strict``, any invalid response fails the job before anything is written.
    """
    with cached(weather_replies.parse_responses(responses)) as parsed:
        rejected = weather_replies.get_rejected_responses(parsed)
        if strict and (invalid_row := rejected.first()):
            raise UnreadableValueError(
                f"Response {invalid_row.response_id} is invalid ({invalid_row.reason}): "
                f"missing {invalid_row.missing_fields}, mistyped {invalid_row.mistyped_fields}."
            )
        invalid_count = warehouse.table(QUARANTINE_TABLE).replace(rejected)
        write_csv(
            weather_replies.to_flat_records(parsed)
            .drop("response_id")
            .toDF(*CSV_COLUMNS),
            csv_folder,
        )
    return ResponseCounts(load_csv_folder(csv_folder, warehouse, table), invalid_count)


def load_delivered_csv(
    deliveries: DataFrame | str,
    warehouse: Warehouse,
    table: str = WEATHER_TABLE,
    strict: bool = False,
) -> int:
    """Overwrite the weather table with the latest version of every delivered weather file and return the row count.

    Timestamps with any offset are converted to UTC. Unparseable numbers and timestamps become null, and malformed
    records are quarantined in ``weather_malformed_records``; with ``strict``, either fails the job.
    """
    with WEATHER_FEED.opened(warehouse.spark, deliveries) as files:
        malformed = csv_content.malformed_records(files, ["path", "file_id"])
        quarantine = warehouse.table(MALFORMED_TABLE)
        if set_aside(malformed, quarantine.replace, quarantine.name) and strict:
            raise_if_malformed(malformed)
        has_records = files.agg(F.max("has_records")).first()[0]
        if has_records is None:
            raise MissingInputError("No weather file was delivered.")
        if not has_records:
            raise EmptyInputError("No delivered weather file has records.")
        return _cast_and_replace_table(
            csv_content.records(files, CSV_COLUMNS),
            plain_float,
            warehouse,
            table,
            strict,
        )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the most recently fetched row per city and observation time, so corrections supersede earlier readings."""
    return get_max_row_per_key(readings, READING_KEY, FETCH_ORDER)


def merge_history(
    responses: DataFrame, warehouse: Warehouse, batch: int, period: str = "month"
) -> list[str]:
    """Upsert a batch of raw responses into the history table, quarantine invalid ones and return the affected periods.

    The history is partitioned by observation ``period`` (year, month or day), and only partitions with readings in
    the batch are read and rewritten. The merge is idempotent, and batches may arrive out of order.
    """
    history = warehouse.period_table(HISTORY_TABLE)
    with cached(weather_replies.parse_responses(responses)) as parsed:
        warehouse.batch_table(HISTORY_QUARANTINE_TABLE).write(
            weather_replies.get_rejected_responses(parsed), batch
        )
        observed_period = format_period(F.col("observed_at"), period).alias(
            PERIOD_COLUMN
        )
        updates = weather_replies.get_valid_readings(parsed).select(
            *HISTORY_COLUMNS, observed_period
        )
        affected_periods = periods_of(updates)
        if len({len(name) for name in [*affected_periods, *history.periods()]}) > 1:
            raise JobError(
                f"The history is not partitioned by {period}; keep to the period that it was started with."
            )
        existing = history.begin_update(updates.schema).where(
            F.col(PERIOD_COLUMN).isin(affected_periods)
        )
        history.finish_update(
            deduplicate_readings(updates.unionByName(existing)), affected_periods
        )
    return affected_periods
