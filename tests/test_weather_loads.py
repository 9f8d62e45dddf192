"""Tests for fetching, loading and merging weather responses. The service, API key and responses are synthetic."""

import io
from datetime import datetime
from urllib.error import HTTPError

import pytest

from martwright.errors import (
    EmptyInputError,
    JobError,
    MissingInputError,
    UnreadableValueError,
)
from martwright.plans import weather_loads
from martwright.session import create_report_df
from martwright.sources import weather_service
from martwright.sources.weather_service import WeatherService
from tests.comparison import assert_rows
from tests.made_up import make_weather_response, create_responses_df, write_files

HEADER = ",".join(weather_loads.CSV_COLUMNS)


def make_weather_service(transport, **overrides) -> WeatherService:
    settings = {
        "requests_per_second": 1e6,
        "retry_seconds": 0,
        "transport": transport,
        **overrides,
    }
    return WeatherService("https://weather.invalid/now", "made-up-key", **settings)


def test_requests_each_city_once_per_run_in_metric_units(spark, warehouse):
    cities_df = create_report_df(
        spark, [("são brel",), ("são brel",), ("a&b",), (" ",), (None,)], "city string"
    )
    service = make_weather_service(lambda url, _timeout: (200, url.partition("?")[2]))
    assert [
        weather_loads.ingest_responses(cities_df, service, warehouse) for _ in range(2)
    ] == [2, 2]
    expected_queries = [
        (f"q={city}&appid=made-up-key&units=metric",)
        for city in ("s%C3%A3o+brel", "a%26b")
    ]
    assert_rows(
        warehouse.read(weather_loads.RESPONSES_TABLE).select("body"),
        expected_queries * 2,
    )
    assert "made-up-key" not in repr(service)


@pytest.mark.parametrize(
    ("outcomes", "expected"),
    [
        ([OSError(), (429, "slow down"), (200, "fine")], ("fine", 200, 3)),
        ([(404, "no such place")], ("no such place", 404, 1)),
        ([(503, "down")] * 3, ("down", 503, 3)),
        ([TimeoutError()] * 3, (None, None, 3)),
    ],
)
def test_retries_only_outages_and_throttling(outcomes, expected):
    remaining_outcomes = iter(outcomes)

    def transport(_url, _timeout):
        if isinstance(outcome := next(remaining_outcomes), Exception):
            raise outcome
        return outcome

    assert make_weather_service(transport).ask("tarvel")[2:] == expected


def test_rate_limit_is_split_across_connections(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(weather_service.time, "sleep", sleep_durations.append)
    make_weather_service(
        lambda *_: (200, ""), connections=4, requests_per_second=2
    ).ask("tarvel")
    assert sum(sleep_durations) == pytest.approx(2, abs=0.5)


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_not_found(url, timeout):
        raise HTTPError(url, 404, "Not Found", {}, io.BytesIO(b"no such place"))

    monkeypatch.setattr(weather_service.request, "urlopen", raise_not_found)
    assert weather_service.http_get("https://weather.invalid/now", 1) == (
        404,
        "no such place",
    )


def test_loads_responses_via_csv_and_overwrites_on_rerun(spark, warehouse, tmp_path):
    csv_dir = tmp_path / "csv"
    weather_loads.load_responses(
        create_responses_df(spark, [make_weather_response(name="Earlier")]),
        str(csv_dir),
        warehouse,
    )
    responses_df = create_responses_df(
        spark, [make_weather_response(descriptions=["mist", "rain"]), "{cut off"]
    )

    assert weather_loads.load_responses(responses_df, str(csv_dir), warehouse) == (1, 1)

    lines = {
        line for file in csv_dir.glob("*.csv") for line in file.read_text().splitlines()
    }
    assert lines == {HEADER, r"Tarvel,20.5,70,mist\nrain,2018-03-04T05:06:07Z"}
    weather_df = warehouse.read("TBL_WEATHER")
    assert weather_df.columns == HEADER.upper().split(",")
    assert_rows(
        weather_df,
        [("Tarvel", 20.5, 70.0, r"mist\nrain", datetime(2018, 3, 4, 5, 6, 7))],
    )
    assert_rows(
        warehouse.read(weather_loads.QUARANTINE_TABLE).select("body"), [("{cut off",)]
    )


def test_strict_load_reports_invalid_field_and_writes_nothing(
    spark, warehouse, tmp_path
):
    with pytest.raises(UnreadableValueError, match="wind"):
        weather_loads.load_responses(
            create_responses_df(spark, [make_weather_response(wind=3)]),
            str(tmp_path / "csv"),
            warehouse,
            strict=True,
        )
    assert (
        not warehouse.table("TBL_WEATHER").exists() and not (tmp_path / "csv").exists()
    )


def test_load_fails_on_missing_or_empty_csv(spark, warehouse, tmp_path):
    with pytest.raises(MissingInputError):
        weather_loads.load_csv_folder(str(tmp_path / "absent"), warehouse)
    with pytest.raises(EmptyInputError):
        weather_loads.load_responses(
            create_responses_df(spark, [None]), str(tmp_path / "csv"), warehouse
        )


def test_quarantine_returns_valid_and_rejected_counts(spark, warehouse):
    assert weather_loads.quarantine_responses(
        create_responses_df(
            spark, [make_weather_response(), make_weather_response(), "{}"]
        ),
        warehouse,
    ) == (2, 1)


@pytest.mark.parametrize(
    ("files", "error"),
    [
        ({"other.csv": "a\n1"}, MissingInputError),
        ({"weather.csv": HEADER}, EmptyInputError),
        (
            {"weather.csv": f"{HEADER}\nTarvel,warm,NA,mist,2018-03-04T05:06:07Z"},
            UnreadableValueError,
        ),
        (
            {"weather.csv": f"{HEADER}\nTarvel,20,NA,mist,2018-03-04 05:06:07"},
            UnreadableValueError,
        ),
    ],
)
def test_strict_load_fails_on_missing_empty_or_invalid_delivered_csv(
    warehouse, tmp_path, files, error
):
    with pytest.raises(error):
        weather_loads.load_delivered_csv(
            write_files(tmp_path, files), warehouse, strict=True
        )


def test_history_merge_is_idempotent_and_handles_out_of_order_batches(spark, warehouse):
    january_epoch = 1_514_800_000
    march_epoch = 1_520_000_000
    first_batch_df = create_responses_df(
        spark,
        [
            make_weather_response(dt=january_epoch, temp=1),
            make_weather_response(dt=march_epoch, temp=2),
        ],
    )
    second_batch_df = create_responses_df(
        spark,
        [
            make_weather_response(dt=march_epoch, temp=3),
            make_weather_response(dt=march_epoch, temp="broken"),
        ],
        first_id=10,
    )

    assert weather_loads.merge_history(second_batch_df, warehouse, batch=2) == [
        "2018-03"
    ]
    weather_loads.merge_history(first_batch_df, warehouse, batch=1)
    weather_loads.merge_history(second_batch_df, warehouse, batch=2)

    assert_rows(
        warehouse.read(weather_loads.HISTORY_TABLE).select(
            "response_id", "temperature"
        ),
        [(0, 1.0), (10, 3.0)],
    )
    assert_rows(
        warehouse.read(weather_loads.HISTORY_QUARANTINE_TABLE).select("response_id"),
        [(11,)],
    )
    with pytest.raises(JobError, match="not partitioned by day"):
        weather_loads.merge_history(first_batch_df, warehouse, batch=3, period="day")


def test_malformed_record_is_quarantined_or_fails_strict_load(warehouse, tmp_path):
    records = "tarvel,20.5,60,mist,2018-03-04T05:06:07Z\ntarvel,cut off"
    input_dir = write_files(tmp_path, {"weather.csv": f"{HEADER}\n{records}"})
    with pytest.raises(
        UnreadableValueError, match="Record 2 of ./weather.csv is malformed"
    ):
        weather_loads.load_delivered_csv(input_dir, warehouse, strict=True)
    assert not warehouse.table(weather_loads.WEATHER_TABLE).exists()
    assert weather_loads.load_delivered_csv(input_dir, warehouse) == 1
    assert_rows(
        warehouse.read(weather_loads.MALFORMED_TABLE).select("raw_record"),
        [("tarvel,cut off",)],
    )
