import hashlib
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from martwright import filesystem
from martwright.errors import EmptyInputError, MissingInputError
from martwright.plans import delivery_checks, shop_files
from martwright.plans.shop_tables import TABLE_COLUMNS, SHOP_FEED
from martwright.scratch import Scratch
from martwright.session import temporary_settings
from martwright.sinks.warehouse import BatchTable, Warehouse
from martwright.sources import large_csv
from martwright.sources.deliveries import (
    Feed,
    read_delivery_folder,
    materialize_split_files,
)
from tests import made_up
from tests.comparison import assert_rows, collect_rows
from tests.made_up import Stop, make_landed_file, write_files

ORDERS = "shop_orders_dataset.csv"
SELLERS = "shop_sellers_dataset.csv"
TWO_TABLE_FEED = SHOP_FEED.only("SHOP_ORDERS", "SHOP_SELLERS")


def test_replace_tables_loads_files_from_all_folders(warehouse, tmp_path):
    files = {
        ORDERS: b"order_id,order_status\no1,s\xe3o\nstray",
        f"drop é/2/{ORDERS}": "note,ORDER_ID\n x ,o2",
        f"drop é/{SELLERS}": "seller_id\ns1",
        f"drop é/{ORDERS.upper()}": "order_id\nignored",
    }
    folder = write_files(tmp_path / "all deliveries", files)
    for _ in range(2):
        assert shop_files.replace_tables(folder, warehouse, TWO_TABLE_FEED) == {
            "SHOP_ORDERS": 2,
            "SHOP_SELLERS": 1,
        }

    orders_df = warehouse.read("SHOP_ORDERS")
    assert sorted(orders_df.columns) == ["NOTE", "ORDER_ID", "ORDER_STATUS"]
    assert_rows(
        orders_df.select(sorted(orders_df.columns)),
        [(None, "o1", "são"), (" x ", "o2", None)],
    )
    assert_rows(
        warehouse.read(shop_files.QUARANTINE_TABLE).select("path", "raw_record"),
        [(f"./{ORDERS}", "stray")],
    )


def test_empty_table_fails_load_unless_skipped(warehouse, tmp_path):
    folder = write_files(tmp_path, {ORDERS: "order_id\no1", SELLERS: "seller_id\n"})
    with pytest.raises(EmptyInputError, match="SHOP_SELLERS"):
        shop_files.replace_tables(folder, warehouse, TWO_TABLE_FEED)
    assert not warehouse.table("SHOP_ORDERS").exists()
    assert shop_files.replace_tables(folder, warehouse, skip_empty=True) == {
        "SHOP_ORDERS": 1
    }


def test_missing_folder_fails_load(warehouse, tmp_path):
    with pytest.raises(MissingInputError):
        shop_files.replace_tables(str(tmp_path / "absent"), warehouse)


def test_replace_table_limits_records_per_file(spark, warehouse):
    assert (
        shop_files.replace_table(spark.range(0, 120_000, 1, 1), warehouse, "T")
        == 120_000
    )
    rows_per_file_df = warehouse.read("T").groupBy("_metadata.file_path").count()
    assert_rows(rows_per_file_df.select("count"), [(50_000,), (50_000,), (20_000,)])


def test_large_file_records_are_distributed_across_partitions(spark):
    lines = (hashlib.sha256(str(i).encode()).hexdigest() for i in range(400_000))
    files_df = made_up.table(
        spark,
        "landed_files",
        [make_landed_file(1, f"a/{ORDERS}", "id\n" + "\n".join(lines))],
    )
    with Scratch(spark) as scratch:
        records_df = shop_files.parse_table_records(
            materialize_split_files(SHOP_FEED.split(files_df), scratch),
            "SHOP_ORDERS",
            ["id"],
        )
        partition_sizes = [
            size
            for _, size in records_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 300_000


def test_schema_inference_uses_values_from_all_files(warehouse, tmp_path):
    folder = write_files(
        tmp_path,
        {"1/t.csv": "zip,price,mixed,none\n041,1,2,", "2/t.csv": "price,mixed\n1.5,x"},
    )
    report_df = shop_files.replace_with_inferred_types(
        folder, warehouse, Feed({"t.csv": "T"})
    )
    expected_types = {
        "ZIP": "bigint",
        "PRICE": "double",
        "MIXED": "string",
        "NONE": "string",
    }
    assert dict(warehouse.read("T").dtypes) == expected_types
    assert_rows(
        warehouse.read("T").select(*expected_types),
        [(41, 1.0, "2", None), (None, 1.5, "x", None)],
    )
    assert_rows(
        report_df.where("leading_zero_count > 0"), [("T", "ZIP", "bigint", 1, 1)]
    )


def test_incremental_load_ingests_each_path_once_and_retries_empty_files(
    warehouse, tmp_path
):
    folder = write_files(
        tmp_path,
        {
            f"a/{ORDERS}": "id\n1\n1",
            f"b/{ORDERS}": "id\n",
            f"c/{ORDERS}": "id\nbad,row",
        },
    )
    assert shop_files.append_new_files(folder, warehouse) == {"SHOP_ORDERS": 2}
    write_files(
        tmp_path, {f"a/{ORDERS}": "id\nchanged", f"b/{ORDERS}": "extra,id\nx,2"}
    )
    assert shop_files.append_new_files(folder, warehouse) == {"SHOP_ORDERS": 1}
    assert shop_files.append_new_files(folder, warehouse) == {}

    assert_rows(
        warehouse.read("SHOP_ORDERS").select("ID", "EXTRA"),
        [("1", None), ("1", None), ("2", "x")],
    )
    ledger_df = warehouse.read("LOADED_FILES").where("LOAD_TIMESTAMP IS NOT NULL")
    assert_rows(ledger_df.select("FILE_NAME"), [(f"a/{ORDERS}",), (f"b/{ORDERS}",)])
    assert warehouse.read(shop_files.QUARANTINE_TABLE).count() == 1


def test_unrecognized_and_already_loaded_files_are_never_opened(
    spark, warehouse, tmp_path
):
    root = tmp_path / "in +é%20"
    folder = write_files(root, {f"a+b %41/{ORDERS}": "id\n1"})
    shop_files.append_new_files(folder, warehouse)
    write_files(root, {f"ü 😀/{ORDERS}": "id\n2", "export.zip": "id\n3"})
    new_or_invalid_path = F.when(
        F.col("folder") == "ü 😀", F.col("relative_path")
    ).otherwise("nowhere")
    files_df = read_delivery_folder(spark, folder).withColumn(
        "relative_path", new_or_invalid_path
    )
    assert shop_files.append_new_files(files_df, warehouse) == {"SHOP_ORDERS": 1}
    assert_rows(
        warehouse.read("LOADED_FILES").select("FILE_NAME"),
        [(f"a+b %41/{ORDERS}",), (f"ü 😀/{ORDERS}",)],
    )


def test_folder_and_table_sources_match_for_any_file_name_and_size(
    spark, tmp_path, monkeypatch
):
    files = {
        f"a/{ORDERS}": b"id,note\n" + b'1,"s\xe3o\nsecond line"\n' * 100 + b"cut off",
        f"_late/{ORDERS}": "id\nsão",
        f".b/deep/er/{ORDERS}": "id\n3",
        f"only empty/{ORDERS}": "",
    }
    monkeypatch.setattr(large_csv, "PART_BYTES", 200)

    def run_jobs(files_df, output_name):
        replaced = Warehouse.temporary(spark)
        appended = Warehouse.temporary(spark)
        assert shop_files.replace_tables(files_df, replaced, skip_empty=True) == {
            "SHOP_ORDERS": 102
        }
        shop_files.append_new_files(files_df, appended)
        reports = (
            replaced.read("SHOP_ORDERS"),
            replaced.read(shop_files.QUARANTINE_TABLE),
            shop_files.audit_ledger(appended),
            delivery_checks.check_completeness(files_df, TWO_TABLE_FEED),
            delivery_checks.transcode(files_df, str(tmp_path / output_name)),
        )
        return [collect_rows(report_df.drop("file_id")) for report_df in reports]

    with temporary_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        folder_results = run_jobs(
            read_delivery_folder(spark, write_files(tmp_path / "in", files)),
            "from folder",
        )
    landed_files_df = made_up.table(
        spark,
        "landed_files",
        [
            make_landed_file(file_id, *file)
            for file_id, file in enumerate(files.items())
        ],
    )
    for actual, expected in zip(
        folder_results, run_jobs(landed_files_df, "from table")
    ):
        assert_rows(actual, expected)
    assert ("only empty", ORDERS, "empty", 0, 0, False) in folder_results[3]
    assert (
        read_delivery_folder(spark, str(tmp_path / "in"), exclude="^[._]").count() == 2
    )


def test_headerless_files_can_be_quarantined_while_valid_files_load(
    warehouse, tmp_path
):
    files = {
        f"{file_index}/{ORDERS}": ",".join(
            f"v{file_index}_{col_index}" for col_index in range(8)
        )
        for file_index in range(1_260)
    }
    folder = write_files(
        tmp_path, files | {SELLERS: "seller_id\ns1", ORDERS: "note,order_id\nx,o1"}
    )
    row_counts = shop_files.append_new_files(
        folder, warehouse, replace(SHOP_FEED, known_columns=TABLE_COLUMNS)
    )
    assert row_counts == {"SHOP_ORDERS": 1, "SHOP_SELLERS": 1}
    assert_rows(
        warehouse.read(shop_files.QUARANTINE_TABLE).groupBy("reason").count(),
        [("no_header", 1_260)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_load_cleans_up_scratch_files_and_is_noop_without_new_data(spark, tmp_path):
    def get_table_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in (tmp_path / "tables").rglob("*")
        }

    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    warehouse = Warehouse(spark, "tidy", str(tmp_path / "tables"))
    folder = write_files(
        tmp_path / "in",
        {f"a/{ORDERS}": "id\n1", f"b/{ORDERS}": "", f"c/{ORDERS}": "id\nbad,row"},
    )
    scratch_before = filesystem.list_directory(spark, checkpoint_dir)
    shop_files.replace_tables(
        folder, Warehouse(spark, "tidy_too", str(tmp_path / "other")), skip_empty=True
    )
    shop_files.append_new_files(folder, warehouse)
    mtimes_before = get_table_mtimes()
    assert shop_files.append_new_files(folder, warehouse) == {}
    assert (
        get_table_mtimes() == mtimes_before
        and filesystem.list_directory(spark, checkpoint_dir) == scratch_before
    )


def test_failure_before_ledger_write_does_not_lose_or_duplicate_rows(
    spark, warehouse, stop_once
):
    initial_files = [
        make_landed_file(1, f"a/{ORDERS}", "id\n1\nbad,row"),
        make_landed_file(2, f"a/{SELLERS}", "id\nwithdrawn"),
    ]
    later_files = [
        make_landed_file(3, f"b/{ORDERS}", "id\n2"),
        make_landed_file(4, f"a/{SELLERS}", ""),
    ]
    stop_once(
        BatchTable,
        "write",
        when=lambda table, *_: shop_files.LEDGER_TABLE in table.name,
    )
    with pytest.raises(Stop):
        shop_files.append_new_files(
            made_up.table(spark, "landed_files", initial_files), warehouse
        )

    shop_files.append_new_files(
        made_up.table(spark, "landed_files", initial_files + later_files), warehouse
    )

    assert_rows(warehouse.read("SHOP_ORDERS").select("ID"), [("1",), ("2",)])
    assert warehouse.read("SHOP_SELLERS").isEmpty()
    assert warehouse.read(shop_files.QUARANTINE_TABLE).count() == 1
    assert_rows(
        shop_files.audit_ledger(warehouse).select("file_id", "rows_loaded"),
        [(1, 1), (3, 1)],
    )


def test_transcode_writes_utf8_copies_and_leaves_input_unchanged(spark, tmp_path):
    content = b"city\r\ns\xe3o\n"
    folder = write_files(
        tmp_path / "in", {f"a/{SELLERS}": content, "a/other.csv": content}
    )
    delivery_checks.transcode(
        read_delivery_folder(spark, folder), str(tmp_path / "out")
    )
    (output_file,) = (tmp_path / "out/a").iterdir()
    assert (output_file.name, output_file.read_bytes()) == (
        "shop_sellers_dataset_utf8.csv",
        "city\r\nsão\n".encode(),
    )
    assert (tmp_path / "in/a" / SELLERS).read_bytes() == content


def test_freshness_detects_stale_source_old_backlog_and_feed_outage(spark):
    files = {
        1: "a/old.csv",
        2: "a/backlog.csv",
        900: "b/backlog.csv",
        901: "a/loaded.csv",
        902: "b/loaded.csv",
    }
    landed_files = [
        *(make_landed_file(hour, path, "id\n1") for hour, path in files.items()),
        make_landed_file(3, "empty/loaded.csv", ""),
    ]
    landed_at = {row[0]: row[3] for row in landed_files}
    feed = Feed({f"{name}.csv": name for name in ("old", "backlog", "loaded", "never")})
    ledger_df = made_up.table(
        spark,
        "loaded_files",
        [("b/backlog.csv", landed_at[902]), ("a/loaded.csv", landed_at[902])],
    )

    def check_freshness(as_of):
        return delivery_checks.freshness(
            made_up.table(spark, "landed_files", landed_files), ledger_df, as_of, feed
        )

    assert_rows(
        check_freshness(landed_at[902]).select(
            "table_name", "paths_not_loaded", "empty_paths", "waiting_since", "status"
        ),
        [
            ("old", 1, 0, landed_at[1], "silent"),
            ("backlog", 1, 0, landed_at[2], "behind"),
            ("loaded", 1, 1, landed_at[902], "fresh"),
            ("never", 0, 0, None, "silent"),
        ],
    )
    assert_rows(
        check_freshness(landed_at[902] + timedelta(days=8)).select("status"),
        [("silent",)] * 4,
    )


def test_header_drift_reports_duplicate_column_and_malformed_header(spark):
    valid_header = ",".join(TABLE_COLUMNS["SHOP_SELLERS"])
    headers = {
        "sound": valid_header,
        "none": "",
        "twice": f"{valid_header},SELLER_CITY",
        "broken": f'{valid_header}"',
    }
    landed_files = [
        make_landed_file(file_id, f"{name}/{SELLERS}", text)
        for file_id, (name, text) in enumerate(headers.items())
    ]
    assert_rows(
        delivery_checks.detect_header_drift(
            made_up.table(spark, "landed_files", landed_files)
        ).drop("table_name"),
        [
            (f"twice/{SELLERS}", [], [], ["SELLER_CITY"], False, False),
            (f"broken/{SELLERS}", None, None, None, None, True),
        ],
    )
