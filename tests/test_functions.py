from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.functions import encoding, geo, numbers, text, times
from martwright.session import create_report_df, temporary_settings
from tests.comparison import collect_rows
from tests.made_up import EDGE_CASE_TIMESTAMPS, garbled


def apply(spark, column_fn, values, data_type="string") -> list:
    df = create_report_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))]


def assert_maps(spark, column_fn, expected: dict, data_type="string") -> None:
    assert dict(zip(expected, apply(spark, column_fn, expected, data_type))) == expected


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    def parse_strict(value):
        try:
            timestamp = datetime.fromisoformat(value or "")
        except ValueError:
            return None
        return timestamp if str(timestamp) == value else None

    expected = {
        value: parse_strict(value)
        for value in [*EDGE_CASE_TIMESTAMPS, "0001-01-01 00:00:00"]
    }
    assert_maps(spark, lambda _: times.parse_time("value"), expected)


def convert_to_shop_timezone(source_timezone):
    return F.expr(times.convert_zone_sql("value", source_timezone, "America/Sao_Paulo"))


def test_timezone_conversion_applies_historical_dst_rules(spark):
    expected = {
        datetime(2018, 1, 1, 0, 30): datetime(2017, 12, 31, 22, 30),
        datetime(2018, 7, 1): datetime(2018, 6, 30, 21),
        None: None,
    }
    assert_maps(
        spark, lambda _: convert_to_shop_timezone("UTC"), expected, "timestamp_ntz"
    )


@pytest.mark.parametrize(
    "source", ["UTC", "America/Los_Angeles", "America/Sao_Paulo", None]
)
def test_timezone_conversion_matches_builtin_at_half_hour_intervals(spark, source):
    timestamps = [
        datetime(2017, 10, 1) + timedelta(minutes=30 * step) for step in range(48 * 180)
    ]
    edge_cases = [
        datetime(1, 1, 2),
        datetime(1582, 10, 10),
        datetime(1900, 1, 1),
        datetime(9999, 12, 31, 12),
    ]

    def matches_builtin(timestamp):
        expected = F.convert_timezone(
            source and F.lit(source), F.lit("America/Sao_Paulo"), timestamp
        )
        return convert_to_shop_timezone(source) == expected

    assert all(apply(spark, matches_builtin, timestamps + edge_cases, "timestamp_ntz"))


def test_formats_unix_seconds_as_utc_regardless_of_session_timezone(spark):
    expected = {
        0: "1970-01-01T00:00:00Z",
        1_520_735_400: "2018-03-11T02:30:00Z",
        253_402_300_799: "9999-12-31T23:59:59Z",
    }
    assert_maps(
        spark,
        lambda seconds: times.to_iso_instant(times.from_unix_seconds(seconds)),
        expected,
        "bigint",
    )


def test_parse_iso_instant_normalizes_offsets_to_utc(spark):
    expected = {
        "2018-03-11T02:30:00Z": datetime(2018, 3, 11, 2, 30),
        "2018-01-01T00:00:00+05:30": datetime(2017, 12, 31, 18, 30),
        "2018-01-01T00:00:00-18:00": datetime(2018, 1, 1, 18),
        **dict.fromkeys(
            [
                "2018-01-01T00:00:00+18:01",
                "2018-01-01T00:00:00",
                "2018-02-30T00:00:00Z",
                None,
            ]
        ),
    }
    assert_maps(spark, times.parse_iso_instant, expected)


@pytest.mark.usefixtures("either_ansi_mode")
def test_numeric_parsers_accept_only_plain_decimal_notation(spark):
    invalid_cases = dict.fromkeys(
        [None, "", " 1", "1\n", "+1", "1e2", "1.", ".5", "NaN", "1d", "٣", "1" * 19]
    )
    assert_maps(
        spark,
        numbers.plain_double,
        {"31.0": 31.0, "-0.5": -0.5, "007": 7.0, **invalid_cases},
    )
    zip_cases = {"04120": 4120, "-5": None, "1234567890": None, **invalid_cases}
    assert_maps(spark, lambda _: numbers.parse_zip_prefix("value"), zip_cases)


def test_floor_to_multiple_rounds_down_without_precision_loss(spark):
    expected = {
        "9.99999999999999999999": 0,
        "10": 10,
        "-0.0": 0,
        "-0.001": -10,
        "-10": -10,
        "old": None,
    }
    assert_maps(spark, lambda age: numbers.floor_to_multiple(age, 10), expected)


def test_missing_value_markers_require_exact_match(spark):
    assert_maps(
        spark,
        text.null_if_missing,
        {"": None, "NA": None, "#N/A N/A": None, " NA": " NA", "na": "na"},
    )


def test_out_of_domain_values_map_to_null(spark):
    assert_maps(
        spark,
        lambda sex: text.in_domain(sex, ["male"]),
        {"male": "male", "Male": None, None: None},
    )
    assert_maps(
        spark,
        lambda code: text.relabel(code, {0: "No"}),
        {0: "No", 2: None, None: None},
        "int",
    )


def test_spelling_key_normalizes_case_accents_and_spaces(spark):
    assert_maps(
        spark,
        text.spelling_key,
        {" SÃO   Brel ": "sao brel", "a\tb": "a\tb", "ø": "ø", None: None},
    )


# The mojibake strings below are synthetic test data.
@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.builds(garbled, st.text(), st.integers(0, 4)), min_size=30))
def test_mojibake_repair_matches_repeated_decoding(spark, texts):
    def repair_mojibake(value, repair_count=0):
        try:
            if not value.isascii():
                return repair_mojibake(
                    value.encode("latin-1").decode(), repair_count + 1
                )
        except UnicodeError:
            pass
        return {"text": value, "repairs": repair_count}

    assert apply(spark, encoding.repair_garbling, texts) == list(
        map(repair_mojibake, texts)
    )


def test_transcoding_is_lossless_for_all_byte_values(spark):
    content = bytes(range(256))
    assert_maps(
        spark,
        encoding.latin1_to_utf8,
        {content: content.decode("latin-1").encode(), b"": b""},
        "binary",
    )
    assert_maps(
        spark,
        encoding.is_multibyte_utf8,
        {"é".encode(): True, b"e": False, b"\xe9": False},
        "binary",
    )


def test_great_circle_distances(spark):
    def compute_km_from_origin(lng):
        point = F.when(
            lng.isNotNull(), F.struct(F.lit(0.0).alias("lat"), lng.alias("lng"))
        )
        return F.round(
            geo.great_circle_km(F.expr("struct(0D AS lat, 0D AS lng)"), point)
        )

    assert_maps(
        spark,
        compute_km_from_origin,
        {0.0: 0, 90.0: 10_008, 180.0: 20_015, None: None},
        "double",
    )
