"""Fetch the current weather for many cities from a weather API."""

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from urllib import error, parse, request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RESPONSE_SCHEMA = "requested_city string, fetched_at timestamp_ntz, body string, http_status int, attempts int"
_RESPONSE_ARROW_TYPES = (
    pa.string(),
    pa.timestamp("us"),
    pa.string(),
    pa.int32(),
    pa.int32(),
)


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Return the response status code and body. HTTP error statuses are returned rather than raised."""
    try:
        response = request.urlopen(url, timeout=timeout_seconds)
    except error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class WeatherService:
    """Rate-limited weather API client. ``requests_per_second`` is shared by all ``connections``, each a Spark task."""

    endpoint: str
    api_key: str = field(repr=False)
    connections: int = 8
    requests_per_second: float = 50.0
    timeout_seconds: float = 10.0
    max_attempts: int = 3
    retry_seconds: float = 1.0
    transport: Callable[[str, float], tuple[int, str]] = http_get

    def ask(self, city: str) -> tuple[str, datetime, str | None, int | None, int]:
        """Fetch one city's weather, retrying outages and throttling with exponential backoff. Return the last result."""
        url = f"{self.endpoint}?{parse.urlencode({'q': city, 'appid': self.api_key, 'units': 'metric'})}"
        for attempt in range(1, self.max_attempts + 1):
            next_request_at = (
                time.monotonic() + self.connections / self.requests_per_second
            )
            try:
                status, body = self.transport(url, self.timeout_seconds)
            except (OSError, HTTPException):
                status, body = None, None
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            time.sleep(max(next_request_at - time.monotonic(), 0))
            is_final = (
                status is not None
                and status != HTTPStatus.TOO_MANY_REQUESTS
                and status < 500
            )
            if is_final or attempt == self.max_attempts:
                return city, fetched_at, body, status, attempt
            time.sleep(self.retry_seconds * 2 ** (attempt - 1))
        raise ValueError("max_attempts must be at least 1.")


def _fetch_response_batches(
    batches: Iterable[pa.RecordBatch], service: WeatherService
) -> Iterator[pa.RecordBatch]:
    column_names = [
        declaration.split()[0] for declaration in _RESPONSE_SCHEMA.split(",")
    ]
    for batch in batches:
        columns = zip(*map(service.ask, batch["requested_city"].to_pylist()))
        yield pa.record_batch(
            [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(columns, _RESPONSE_ARROW_TYPES)
            ],
            column_names,
        )


def fetch_responses(cities: DataFrame, service: WeatherService) -> DataFrame:
    """Fetch one raw response for each distinct, non-blank value in the single-column DataFrame ``cities``.

    Every action on the result calls the API again, so write it out once and work from the saved copy.
    """
    distinct_cities = (
        cities.toDF("requested_city").where(F.trim("requested_city") != "").distinct()
    )
    responses = distinct_cities.repartition(
        service.connections, "requested_city"
    ).mapInArrow(partial(_fetch_response_batches, service=service), _RESPONSE_SCHEMA)
    return responses.select(
        F.xxhash64("requested_city", "fetched_at").alias("response_id"), "*"
    )
