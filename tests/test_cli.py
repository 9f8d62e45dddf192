"""End-to-end CLI tests that chain commands as a user would. All files and the weather API key are synthetic."""

import io
import json
import zipfile
from functools import partial

import pytest

from martwright import cli
from tests import made_up
from tests.comparison import assert_rows

ORDERS_CSV = "order_id,customer_id,order_status,order_purchase_timestamp\no1,c1,delivered,2018-01-01 00:30:00\n"
CUSTOMERS_CSV = b"customer_id,customer_unique_id,customer_city,customer_state\nc1,p1,s\xe3o brel,AA\n"
EXPECTED_FACT_ROWS = [(2017, "delivered", "AA", "são brel", 1, 1)]


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args, status: int = 0) -> str:
        assert cli.main(["--schema", warehouse.schema, *map(str, args)]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_builds_facts_and_marts_from_archive_with_custom_file_names(
    run, warehouse, tmp_path
):
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        archive.writestr("sales.csv", ORDERS_CSV)
        archive.writestr("shop_customers.csv", CUSTOMERS_CSV)
    downloads = made_up.write_files(
        tmp_path / "downloads", {"export.zip": zip_buffer.getvalue()}
    )

    assert "sales.csv" in run("extract", downloads, tmp_path / "files")
    assert "export/part-000001/sales.csv" in run(
        "split-csv", tmp_path / "files", tmp_path / "parts"
    )
    run(
        "files-to-facts",
        tmp_path / "parts",
        "--file",
        "sales.csv=SHOP_ORDERS",
        "--file",
        "shop_customers.csv",
    )
    assert_rows(warehouse.read("fact_orders_geography"), EXPECTED_FACT_ROWS)

    run("build-models", "--select", "fact_orders", "--source-zone", "America/Sao_Paulo")
    assert_rows(warehouse.read("fact_orders"), [(2018, "delivered", 1, 1)])
    assert run("test-models").count("pass|") == 6

    run(
        "export-sources",
        tmp_path / "sources",
        "--tables",
        "SHOP_ORDERS",
        "SHOP_CUSTOMERS",
    )
    run(
        "query", "top_cities_per_state", tmp_path / "sources", "--save-as", "top_cities"
    )
    assert_rows(warehouse.read("top_cities"), [(2017, "AA", 1, "são brel", 1, 1.0)])
    assert "são brel" in run("refresh-geography", tmp_path / "sources", "--batch", 1)


def test_checks_plans_and_appends_deliveries(run, tmp_path):
    folder = made_up.write_files(
        tmp_path / "in", {"a/shop_orders_dataset.csv": ORDERS_CSV}
    )
    assert "shop_sellers_dataset.csv" in run("check-deliveries", folder, status=1)
    assert "are missing or have no records" in run("load-files", folder, status=1)
    assert "load|" in run("plan-load", folder)
    assert "SHOP_ORDERS: 1" in run("append-files", folder)
    assert "skip|" in run("plan-load", folder)
    assert "a/shop_orders_dataset_utf8.csv" in run(
        "transcode", folder, tmp_path / "out"
    )
    assert "2018-01" in run("merge-orders", folder, "--batch", 1)


def test_ingests_weather_api_responses_into_tables(
    run, warehouse, tmp_path, monkeypatch
):
    fetch_args = ("fetch-weather", "https://weather.invalid/now", "--city", "tarvel")
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    assert cli.API_KEY_VARIABLE in run(*fetch_args, status=1)

    body = json.dumps(made_up.make_weather_response())
    monkeypatch.setenv(cli.API_KEY_VARIABLE, "made-up-key")
    monkeypatch.setattr(
        cli,
        "WeatherService",
        partial(cli.WeatherService, transport=lambda *_: (200, body)),
    )
    assert "replies: 1" in run(*fetch_args)
    assert "valid: 1\ninvalid: 0" in run("load-weather", tmp_path / "csv", "--strict")
    assert "2018-03" in run("merge-weather", "--batch", 1)
    assert_rows(warehouse.read("TBL_WEATHER").select("CITY"), [("Tarvel",)])


def test_passenger_and_weather_file_commands(run, tmp_path):
    files = {
        "passengers.csv": "Name,Sex,Age,Survived\nTev,male,old,1",
        "weather.csv": "city\nTarvel\nBrel",
    }
    folder = made_up.write_files(tmp_path / "in", files)
    assert "rows: 1" in run(
        "clean-passengers", f"{folder}/passengers.csv", tmp_path / "out"
    )
    assert "'old'" in run(
        "clean-passengers",
        f"{folder}/passengers.csv",
        tmp_path / "out",
        "--strict",
        status=1,
    )
    assert "rows: 1" in run("load-passengers", folder)
    assert "rows: 2" in run("load-weather-files", folder)


def test_stream_processes_available_files_and_terminates(run, warehouse, awkward_dir):
    assert "last batch: 0" in run("stream", "weather-latest", awkward_dir)
    assert warehouse.read("weather_latest").count() == 3


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(cli.queries.by_name()) <= set(capsys.readouterr().out.split())
