"""Test data builders. All names, API responses and files are synthetic, including the corrupted ones."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.plans.shop_tables import CUSTOMER_COLUMNS, ORDER_COLUMNS, SHOP_FEED
from martwright.session import create_report_df

SCHEMAS = {
    "shop_orders": ", ".join(f"{name} string" for name in ORDER_COLUMNS),
    "shop_customers": ", ".join(f"{name} string" for name in CUSTOMER_COLUMNS),
    "shop_order_items": """order_id string, order_item_id bigint, product_id string, seller_id string,
        shipping_limit_date string, price decimal(12,2), freight_value decimal(12,2)""",
    "shop_order_payments": """order_id string, payment_sequential bigint, payment_type string,
        payment_installments bigint, payment_value decimal(12,2)""",
    "shop_order_reviews": """review_id string, order_id string, review_score bigint, review_comment_title string,
        review_comment_message string, review_creation_date string, review_answer_timestamp string""",
    "shop_products": """product_id string, product_category_name string, product_photos_qty bigint,
        product_weight_g bigint, product_length_cm bigint, product_height_cm bigint, product_width_cm bigint""",
    "shop_sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "shop_geolocation": """geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double,
        geolocation_city string, geolocation_state string""",
    "passengers": "passenger_id bigint, name string, sex string, age string, survived string",
    "weather_responses": "response_id bigint, requested_city string, fetched_at timestamp_ntz, body string",
    "landed_files": "file_id bigint, folder string, base_name string, arrived_at timestamp_ntz, content binary",
    "loaded_files": "file_name string, load_timestamp timestamp_ntz",
    "large_file_blocks": "block_id bigint, path string, content binary",
}


class Stop(Exception):
    """Raised to simulate a killed job."""


def _pad_rows(table_name: str, rows) -> list[tuple]:
    num_columns = len(StructType.fromDDL(SCHEMAS[table_name]))
    return [(*row, *[None] * (num_columns - len(row))) for row in rows]


def table(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Create a source table DataFrame, filling omitted trailing columns with nulls."""
    return create_report_df(
        spark, _pad_rows(table_name, rows), SCHEMAS[table_name]
    ).coalesce(2)


def write_table(path, table_name: str, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in _pad_rows(table_name, rows)],
            schema,
        ),
        path,
    )


def make_weather_response(
    city_id=1, dt=1_520_139_967, temp=20.5, descriptions=("mist",), **overrides
) -> dict:
    return {
        "dt": dt,
        "id": city_id,
        "cod": 200,
        "sys": {"sunset": 2, "country": "XB", "sunrise": 1},
        "base": "masts",
        "main": {
            "temp": temp,
            "humidity": 70,
            "pressure": 1000,
            "temp_max": 21.0,
            "temp_min": 19,
            "sea_level": 1000,
            "feels_like": 20.0,
            "grnd_level": 990,
        },
        "name": "Tarvel",
        "wind": {"deg": 90, "speed": 1.5},
        "coord": {"lat": -20.0, "lon": -45.0},
        "clouds": {"all": 0},
        "weather": [
            {"id": 1, "icon": "k1", "main": "Murky", "description": text}
            for text in descriptions
        ],
        "timezone": -10_800,
        "visibility": 9000,
        **overrides,
    }


def csv_bytes(rows, charset="utf-8", **csv_options) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **csv_options).writerows(rows)
    return buffer.getvalue().encode(charset, errors="replace")


def make_landed_file(file_id: int, path: str, content: bytes | str) -> tuple:
    """Build a `landed_files` row whose arrival time increases with `file_id`."""
    folder, _, base_name = path.rpartition("/")
    raw = content if isinstance(content, bytes) else content.encode()
    return (
        file_id,
        folder,
        base_name,
        datetime(2020, 3, 1) + timedelta(hours=file_id),
        raw,
    )


def write_files(root: Path, files: dict[str, bytes | str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def create_responses_df(spark: SparkSession, bodies, first_id: int = 0) -> DataFrame:
    """Create a weather responses DataFrame from strings or dicts, with fetch times one minute apart in ID order."""
    texts = [json.dumps(body) if isinstance(body, dict) else body for body in bodies]
    start = datetime(2018, 3, 4)
    rows = [
        (i, "tarvel", start + timedelta(minutes=i), text)
        for i, text in enumerate(texts, first_id)
    ]
    return table(spark, "weather_responses", rows)


def garbled(text: str, times: int = 1) -> str:
    return garbled(text.encode().decode("latin-1"), times - 1) if times else text


EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2018-02-30 10:00:00",
    "2018-01-01 24:00:00",
    "2018-01-01 10:00:60",
    "2018-1-01 10:00:00",
    "2018-01-01T10:00:00",
    " 2018-01-01 10:00:00",
    "2018-01-01 10:00:00\n",
    "0000-01-01 10:00:00",
    "2018-01-01",
    "٢٠١٨-01-01 10:00:00",
    "2018-01-01 00:30:00",
    "2018-01-01 02:00:00",
    "2018-03-11 02:30:00",
    "2017-11-05 01:30:00",
    "2017-10-15 00:30:00",
    "2018-02-17 23:30:00",
    "1969-12-31 23:59:59",
    "2018-12-31 23:00:00",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    "   ",
    "NA",
    "null",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "#tag",
    "😀",
    "são",
    garbled("são"),
    garbled("ação 😀", 3),
    "Ã sozinho",
    garbled("é") + "ā",
    "word " * 3_000,
]
ZIPS = [
    None,
    "",
    "04120",
    "4120",
    "04120",
    "77000",
    " 77000",
    "-5",
    "1234567890",
    "12e3",
    "٣",
    "000000001",
    "555",
]
CITIES = [
    None,
    "",
    "são brel",
    "SÃO  BREL",
    " sao brel ",
    "são brel",
    garbled("são brel"),
    "tarvel",
    "Tarvel",
    "😀",
    "ａ",
]
STATES = [None, "", "AA", "AA", "AA", "BB", "aa"]
STATUSES = [
    None,
    "",
    "delivered",
    "delivered",
    "delivered",
    "shipped",
    "approved",
    "canceled",
    "Delivered",
    "shipped ",
]
AGES = [
    None,
    "",
    "NA",
    "31.0",
    "4",
    "0.5",
    "-0.5",
    "-10",
    "1e2",
    " 20",
    "20.",
    "NaN",
    "59.99",
    "60",
    "old",
]


class _RandomDataGenerator(random.Random):
    def key(self, prefix: str, cardinality: int) -> str | None:
        """Return a skewed random key: the first ID is drawn about a third of the time, and some are null or empty."""
        return self.choices(
            [f"{prefix}0", f"{prefix}{self.randrange(cardinality)}", None, ""],
            [33, 60, 5, 2],
        )[0]

    def time(self, days: int = 200) -> str | None:
        if self.random() < 0.25:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        return str(
            datetime(2017, 11, 1) + timedelta(hours=12 * self.randrange(2 * days))
        )

    def money(self) -> Decimal | None:
        return self.choice(
            [
                None,
                Decimal("0.00"),
                Decimal("-5.00"),
                Decimal("5.00"),
                Decimal("9999999999.99"),
            ]
        )

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 5)


def _generate_shop_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    pick, key = rng.choice, rng.key
    sizes = [None, None, 0, 7, 120]
    degrees = [None, float("nan"), 95.0, -90.0, -20.5, -20.5004, -20.51, -3.25, 40.0]

    def make_item() -> tuple:
        item_key = key("o", 160), pick([None, 1, 2])
        return (
            *item_key,
            key("g", 30),
            key("s", 9),
            pick(EDGE_CASE_TIMESTAMPS[:2]),
            rng.money(),
            rng.money(),
        )

    def make_review() -> tuple:
        ids = key("r", 150), key("o", 160)
        return (
            *ids,
            pick([None, 0, 1, 2, 4, 5, 9]),
            pick(EDGE_CASE_STRINGS[:8]),
            pick(EDGE_CASE_STRINGS),
            rng.time(),
            rng.time(),
        )

    def make_product() -> tuple:
        return (
            key("g", 28),
            pick([None, "", *"abcdÉ"]),
            1,
            pick(sizes),
            pick(sizes),
            pick(sizes),
            None,
        )

    table_specs = {
        "shop_orders": (
            300,
            lambda: (
                key("o", 150),
                key("c", 60),
                pick(STATUSES),
                *(rng.time() for _ in range(5)),
            ),
        ),
        "shop_customers": (
            90,
            lambda: (
                key("c", 60),
                key("p", 70),
                pick(ZIPS),
                pick(CITIES),
                pick(STATES),
            ),
        ),
        "shop_order_items": (400, make_item),
        "shop_order_payments": (
            150,
            lambda: (key("o", 170), pick([None, 1, 2]), "voucher", 1, rng.money()),
        ),
        "shop_order_reviews": (200, make_review),
        "shop_products": (50, make_product),
        "shop_sellers": (
            12,
            lambda: (key("s", 8), pick(ZIPS), pick(CITIES), pick(STATES)),
        ),
        "shop_geolocation": (
            200,
            lambda: (
                pick(ZIPS[:-1]),
                pick(degrees),
                pick(degrees),
                pick(CITIES),
                pick(STATES),
            ),
        ),
    }
    return {
        name: rng.with_copies([make_row() for _ in range(count)])
        for name, (count, make_row) in table_specs.items()
    }


def _generate_weather_body(rng: _RandomDataGenerator) -> str | None:
    payload = make_weather_response(
        city_id=rng.choice([1, 1, 2, "3"]),
        dt=1_514_700_000 + 1_800 * rng.choice([0, 1, 2, 40, 41, 3_353, 3_354]),
        temp=rng.choice([-3.5, 0, "21.25", 1e10, 30.1]),
        descriptions=rng.choices(
            ["mist", "NA", 'rain, "heavy"', "névoa\n", ""], k=rng.randrange(4)
        ),
        name=rng.choice(["Tarvel", "TARVEL", "", "None", " São Brel "]),
    )
    corruptions = [
        {"dt": -1},
        {"dt": 1.5},
        {"name": 7},
        {"wind": "calm"},
        {"coord": None},
        {"weather": [None, {"id": "x"}]},
        {"weather": {}},
        {"main": {"temp": True}},
        {"cod": "2e2"},
        {"sys": []},
    ]
    body = json.dumps(
        payload | (rng.choice(corruptions) if rng.random() < 0.3 else {}),
        indent=rng.choice([None, 2]),
    )
    return rng.choices([body, body[:-9], None, "", "[]", "{}"], [80, 4, 4, 2, 2, 2])[0]


def _generate_csv_content(
    rng: _RandomDataGenerator, header: list[str], rows: list
) -> bytes:
    if rng.random() < 0.15:
        return rng.choice(
            [b"", b"\n\r\n", csv_bytes([header]), csv_bytes([header, ["lonely"] * 12])]
        )
    column_order = rng.sample(range(len(header)), len(header) - (rng.random() < 0.2))
    column_order += rng.choice([[], [], [column_order[0]]])
    lines = [
        [rng.choice([str.upper, str.lower])(header[index]) for index in column_order]
    ]
    lines += [[row[index] for index in column_order] for row in rows]
    lines.insert(rng.randrange(1, len(lines) + 1), rng.choice([[], ["stray"] * 11]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_end = rng.choice(["\n", "\r\n"])
    content = csv_bytes(lines, "utf-8", quoting=quoting, lineterminator=line_end)
    malformed_variants = [
        content + b'"broken"quote,x\n',
        content + b'"never closed\n1,2',
    ]
    return rng.choice([content, content.rstrip(b"\r\n"), *malformed_variants])


def _generate_landed_files(
    rng: _RandomDataGenerator, tables: dict[str, list]
) -> list[tuple]:
    timestamps = [
        "2018-03-11T02:30:00Z",
        "2018-01-01T00:00:00+05:30",
        "2018-01-01T00:00:00-18:00",
        "2018-01-01T00:00:00+18:01",
        "2018-01-01T00:00:00",
        "2018-02-30T00:00:00Z",
        "NA",
    ]
    translations = (
        ["product_category_name", "product_category_name_english", "note.x `y`"],
        [("abc"[i % 3], text, "007") for i, text in enumerate(EDGE_CASE_STRINGS)],
    )
    contents = dict.fromkeys(SHOP_FEED.files, translations)
    for name, rows in tables.items():
        if name.startswith("shop_"):
            contents[f"{name}_dataset.csv"] = (
                StructType.fromDDL(SCHEMAS[name]).names,
                rows,
            )
    contents["passengers.csv"] = (
        ["PassengerId", "Name", "Sex", "Age", "Survived"],
        tables["passengers"],
    )
    contents["weather.csv"] = (
        ["city", "temperature", "humidity", "weather_description", "timestamp"],
        [
            (
                rng.choice(EDGE_CASE_STRINGS),
                rng.choice(AGES),
                rng.choice(AGES),
                r"a\nb",
                timestamp,
            )
            for timestamp in timestamps * 3
        ],
    )
    contents["SHOP_ORDERS_DATASET.CSV"] = contents["relatório.v2.csv"] = contents[
        ".csv"
    ] = contents["weather.csv"]
    files = []
    for folder in ("drop 1", "drop/2", "drop_é%3"):
        for name, (header, rows) in contents.items():
            for _ in range(rng.choice([0, 1, 1, 2, 3]) + (folder == "drop 1")):
                arrived_at = datetime(2020, rng.choice([3, 4]), 1)
                files.append(
                    (
                        folder,
                        name,
                        arrived_at,
                        _generate_csv_content(
                            rng, header, rng.choices(rows[:40], k=25)
                        ),
                    )
                )
    files = rng.with_copies(files) + [
        ("strays only", "notes.txt", datetime(2020, 2, 1), b"\xff")
    ]
    return [
        (file_id, *file)
        for file_id, file in zip(rng.sample(range(1000), len(files)), files)
    ]


def _generate_file_blocks() -> list[tuple]:
    """Split review exports into five-byte blocks with non-contiguous IDs, returned in reverse order."""
    exports = {
        "a/marked.csv": b'\xef\xbb\xbfREVIEW_ID,review_comment_message\r\nr1,"two\r\n""lines"""\r\n\r\nr2,\nr2,',
        "a/broken.csv": b'order_id,review_id,extra\no1,r3,x\no2\no3,r"4,x\no4,"never closed,x\n',
        "b/header_only.csv": b"review_id,order_id\n",
        "b/no_bytes.csv": b"",
    }
    blocks = [
        (path, data[start : start + 5])
        for path, data in exports.items()
        for start in range(0, len(data) + 1, 5)
    ]
    return [(3 * i, *block) for i, block in enumerate(blocks)][::-1]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    pick = rng.choice
    tables = _generate_shop_tables(rng)
    names = [*EDGE_CASE_STRINGS, "Orlam, Mrs. Tesa"]
    sexes = [None, "male", "female", "Male"]
    tables["passengers"] = [
        (i, pick(names), pick(sexes), pick(AGES), pick([None, "0", "1", "01", "2"]))
        for i in range(-5, 120)
    ]
    fetch_times = [
        datetime(2017, 12, 31) + timedelta(minutes=30 * i) for i in range(100)
    ]
    tables["weather_responses"] = [
        (
            i,
            pick(["tarvel", "são brel", ""]),
            pick(fetch_times),
            _generate_weather_body(rng),
        )
        for i in range(300)
    ]
    tables["landed_files"] = _generate_landed_files(rng, tables)
    tables["large_file_blocks"] = _generate_file_blocks()
    tables["loaded_files"] = [
        ("drop/2/shop_orders_dataset.csv", None),
        ("gone/x.csv", datetime(2020, 1, 1)),
        ("drop 1/weather.csv", datetime(2020, 1, 2)),
        ("drop 1/shop_sellers_dataset.csv", datetime(2020, 4, 1)),
    ]
    return tables
