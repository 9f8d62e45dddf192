"""Schema validation, parsing and flattening of raw weather API responses.

These are row-level transformations, so batch and streaming jobs share them.
"""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.times import EPOCH, to_iso_instant
from martwright.operators.sizing import repartition_small_input, with_columns_once
from martwright.sources import json_records

# All fields are required in a valid response.
RESPONSE_SCHEMA_DDL = """
    dt bigint,
    id bigint,
    cod bigint,
    sys struct<sunset: bigint, country: string, sunrise: bigint>,
    base string,
    main struct<temp: double, humidity: bigint, pressure: bigint, temp_max: double, temp_min: double,
                sea_level: bigint, feels_like: double, grnd_level: bigint>,
    name string,
    wind struct<deg: bigint, speed: double>,
    coord struct<lat: double, lon: double>,
    clouds struct<`all`: bigint>,
    weather array<struct<id: bigint, icon: string, main: string, description: string>>,
    timezone bigint,
    visibility bigint
"""
# JSON keys that are renamed in typed records because they clash with common identifiers.
RENAMED_KEYS = {"id": "id_", "main": "main_", "sys": "sys_"}
# A literal backslash-n rather than a newline, so that each reading stays on one CSV line.
DESCRIPTION_SEPARATOR = r"\n"
MAX_EPOCH_SECONDS = 253_402_300_799

# Responses compress about 10x and are expensive to validate, so even a small input on disk keeps a core busy.
_MIN_TASK_BYTES = 200_000


@cache
def _response_schema() -> StructType:
    return StructType.fromDDL(RESPONSE_SCHEMA_DDL)


def _field_sql(path: str) -> str:
    return json_records.get_typed_field("document", _response_schema(), path)


def _time_in_range_sql() -> str:
    return f"{_field_sql('dt')} BETWEEN 0 AND {MAX_EPOCH_SECONDS}"


def _validate_responses(responses: DataFrame) -> DataFrame:
    parsed = json_records.parse_json_document(
        repartition_small_input(responses, "response_id", _MIN_TASK_BYTES), "body"
    )
    is_valid = f"{json_records.conforms_to_schema('document', _response_schema())} AND {_time_in_range_sql()}"
    return with_columns_once(parsed, is_valid=is_valid)


def parse_typed_records(responses: DataFrame) -> DataFrame:
    """Parse each valid response into a fully typed nested record, with ``response_id`` as the first column."""
    record_sql = json_records.cast_variant("document", _response_schema(), RENAMED_KEYS)
    return (
        _validate_responses(responses)
        .where("is_valid")
        .selectExpr("response_id", f"inline(array({record_sql}))")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response once. Valid rows get a ``reading`` struct; invalid rows keep their body and document.

    The result is compact, so cache it when calling both ``get_valid_readings`` and ``get_rejected_responses``.
    """
    reading_sql = f"""
        struct({_field_sql("id")} AS city_id,
               timestampadd(SECOND, {_field_sql("dt")}, {EPOCH}) AS observed_at,
               {_field_sql("name")} AS city,
               {_field_sql("main.temp")} AS temperature,
               {_field_sql("main.humidity")} AS humidity,
               {_field_sql("timezone")} AS utc_offset_seconds,
               {_field_sql("weather.description")} AS descriptions)
    """
    return _validate_responses(responses).selectExpr(
        "response_id",
        "requested_city",
        "fetched_at",
        "is_valid",
        f"if(is_valid, {reading_sql}, NULL) AS reading",
        "if(is_valid, NULL, body) AS body",
        "if(is_valid, NULL, document) AS document",
    )


def get_valid_readings(parsed: DataFrame) -> DataFrame:
    """Return the valid responses with the ``reading`` struct flattened."""
    return parsed.where("is_valid").select(
        "response_id", "requested_city", "fetched_at", "reading.*"
    )


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the invalid responses with their rejection ``reason``, missing and mistyped fields, and raw body."""
    violations_sql = f"if(document IS NULL, array(), {json_records.find_schema_violations('document', _response_schema())})"
    invalid_time_sql = f"if(NOT {_time_in_range_sql()}, array('dt'), array())"
    return with_columns_once(
        parsed.where("NOT is_valid"), faults=violations_sql
    ).selectExpr(
        "response_id",
        "if(document IS NULL, 'unreadable', 'bad_fields') AS reason",
        "sort_array(array_distinct(filter(faults, fault -> fault.is_missing).path)) AS missing_fields",
        f"sort_array(array_union(filter(faults, fault -> NOT fault.is_missing).path, {invalid_time_sql})) AS mistyped_fields",
        "requested_city",
        "fetched_at",
        "body",
    )


def to_flat_records(parsed: DataFrame) -> DataFrame:
    """Select ``response_id`` and the five weather table columns from valid responses, formatting times as ISO-8601."""
    return get_valid_readings(parsed).select(
        "response_id",
        "city",
        "temperature",
        "humidity",
        F.array_join("descriptions", DESCRIPTION_SEPARATOR).alias(
            "weather_description"
        ),
        to_iso_instant(F.col("observed_at")).alias("observed_at"),
    )
