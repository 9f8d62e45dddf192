"""Tests for incremental merges and refreshes: batch replays and mid-batch failures must not change the result."""

from unittest import mock

import pytest

from martwright.errors import JobError
from martwright.plans import geography_refresh, order_versions
from martwright.session import create_report_df
from martwright.sinks import keyed_log
from martwright.sinks.warehouse import BATCH_COLUMN, PeriodTable, Warehouse
from tests import made_up
from tests.comparison import assert_rows
from tests.made_up import Stop

JANUARY = "2018-01-15 12:00:00"
JUNE = "2018-06-15 12:00:00"


def create_order_file_df(spark, file_id: int, *records: str):
    content = "\n".join(["order_id,order_status,order_purchase_timestamp", *records])
    return made_up.table(
        spark,
        "landed_files",
        [made_up.make_landed_file(file_id, "a/shop_orders_dataset.csv", content)],
    )


def test_order_merge_recovers_from_failure_and_ignores_replayed_and_stale_files(
    spark, warehouse, stop_once
):
    existing_orders = [
        ("o1", "c", "old", JANUARY),
        ("o1", "c", "older", None),
        (None, "c", "no id", JANUARY),
    ]
    order_versions.init_merged_orders(
        made_up.table(spark, "shop_orders", existing_orders), warehouse
    )
    updates_df = create_order_file_df(
        spark, 2, "o1,first,", f"o1,moved,{JUNE}", "o2,new,", ",no id,", "malformed"
    )

    stop_once(PeriodTable, "_register_partitions")
    with pytest.raises(Stop):
        order_versions.merge_order_files(updates_df, warehouse)
    assert order_versions.merge_order_files(updates_df, warehouse) == [
        "2018-01",
        "2018-06",
        "unknown",
    ]
    assert (
        order_versions.merge_order_files(
            updates_df.union(create_order_file_df(spark, 1, "o2,stale,")), warehouse
        )
        == []
    )

    merged_df = warehouse.read(order_versions.MERGED_ORDERS_TABLE).select(
        "order_id", "order_status", "merge_action", "file_id"
    )
    assert_rows(
        merged_df,
        [
            ("o1", "moved", "updated", 2),
            ("o2", "new", "inserted", 2),
            (None, "no id", "kept", None),
        ],
    )
    quarantine_df = warehouse.read(order_versions.MERGE_QUARANTINE_TABLE)
    assert_rows(
        quarantine_df.select("reason"), [("no_order_id",), ("wrong_field_count",)]
    )


def test_status_history_starts_from_source_table_status(spark):
    existing_orders = [
        ("o1", "c", "shipped", JUNE),
        ("o1", "c", "created"),
        ("o3", "c", "same"),
    ]
    source_df = made_up.table(spark, "shop_orders", existing_orders)
    first_file_df = create_order_file_df(
        spark, 1, "o1,delivered,", "o2,created,", "o3,same,"
    )
    second_file_df = create_order_file_df(spark, 2, "o1,canceled,")
    arrival_times = [
        file_df.first().arrived_at for file_df in (first_file_df, second_file_df)
    ]
    assert_rows(
        order_versions.build_status_history(
            source_df, first_file_df.union(second_file_df)
        ),
        [
            ("o1", 1, "shipped", None, arrival_times[0]),
            ("o1", 2, "delivered", arrival_times[0], arrival_times[1]),
            ("o1", 3, "canceled", arrival_times[1], None),
            ("o2", 1, "created", arrival_times[0], None),
            ("o3", 1, "same", None, None),
        ],
    )


def test_keyed_table_compacts_runs_and_returns_latest_batch_per_key(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_log, "RUNS_PER_LEVEL", 2)
    table = keyed_log.KeyedTable(warehouse, "t", ["key"])
    for batch in (0, 1, 2, 3, 3, 4):
        table.append(
            spark.sql(
                f"SELECT explode(array(NULL, NULL, {batch})) AS key, {batch} AS value"
            ),
            batch,
        )
    current_df = Warehouse(spark, f"{warehouse.schema}_again", warehouse.location).read(
        "t"
    )
    assert_rows(
        current_df, [(None, 4), (None, 4), *((batch, batch) for batch in range(5))]
    )
    folders = {
        path.split("/")[-2].partition("_buckets")[0] for path in current_df.inputFiles()
    }
    assert folders == {"level2_batches0-3", "level0_batches4-4", "no_rows"}


@pytest.mark.usefixtures("as_if_large")
def test_lookup_returns_all_matches_with_duplicate_keys(spark, warehouse):
    log = keyed_log.KeyedLog(warehouse, "t", ["key"])
    stored_keys = [None, *range(9)]
    log.append(create_report_df(spark, [(key,) for key in stored_keys], "key long"), 0)
    for keys in (
        [],
        [None, 1, 1],
        [1] * 9 + [None],
        [1] * 9 + [2, 3, None],
        [*range(2, 12)],
    ):
        matched_df = log.look_up(
            create_report_df(spark, [(key,) for key in keys], "key long")
        )
        assert_rows(matched_df, [(key, 0) for key in stored_keys if key in keys])


@pytest.mark.usefixtures("as_if_large")
def test_planning_large_lookup_reads_only_leading_keys(spark, warehouse):
    log = keyed_log.KeyedLog(warehouse, "t", ["id"])
    log.append(spark.range(3), 0)
    keys_df = spark.range(0, 200, numPartitions=2).selectExpr(
        "if(id < 100, id, raise_error('read too far')) AS id"
    )
    assert log.look_up(keys_df).columns == ["id", BATCH_COLUMN]


BATCHES = {
    1: (
        [("o1", "c1", "shipped", JUNE), ("o2", "c2", "shipped", JUNE)],
        [("c1", "p1", None, "tarvel")],
    ),
    2: (
        [("o1", "c1", "shipped", JUNE), ("o3", "c1", "shipped", None)],
        [("c2", "p1", None, "tarvel")],
    ),
}


def refresh(warehouse, batch: int) -> None:
    orders, customers = BATCHES.get(batch, ([], []))
    spark = warehouse.spark
    tables = made_up.table(spark, "shop_orders", orders), made_up.table(
        spark, "shop_customers", customers
    )
    geography_refresh.refresh_fact(*tables, warehouse, batch)


def test_refresh_handles_late_arriving_customers_failures_and_replays(
    warehouse, stop_once
):
    refresh(warehouse, 1)
    stop_once(PeriodTable, "_register_partitions")
    with pytest.raises(Stop):
        refresh(warehouse, 2)
    with pytest.raises(JobError, match="Batch 2 did not finish"):
        refresh(warehouse, 3)
    for batch in (2, 2, 1):
        refresh(warehouse, batch)

    expected = [
        (2018, "shipped", None, "tarvel", 2, 1),
        (None, "shipped", None, "tarvel", 1, 1),
    ]
    assert_rows(geography_refresh.read_fact(warehouse), expected)
    with pytest.raises(JobError, match="Batch 0 is new"):
        refresh(warehouse, 0)


def test_refresh_reads_each_log_once_and_derives_years_from_aggregates(warehouse):
    refresh(warehouse, 1)
    with (
        mock.patch.object(
            keyed_log, "read_buckets", wraps=keyed_log.read_buckets
        ) as read_buckets_spy,
        mock.patch.object(
            geography_refresh, "periods_of", wraps=geography_refresh.periods_of
        ) as periods_of_spy,
    ):
        refresh(warehouse, 2)
    logs = [call.args[1].rpartition("_")[2] for call in read_buckets_spy.call_args_list]
    assert sorted(logs) == ["customers", "members", "orders"]
    assert not any(
        "/_logs/" in path for path in periods_of_spy.call_args.args[0].inputFiles()
    )


def test_refresh_interrupted_between_log_writes_matches_rebuild_for_nulls_and_duplicates(
    spark, warehouse, stop_once
):
    existing_customer = ("c1", "p1", None, "tarvel")
    null_id_customer = (None, "p9", None, "tarvel")
    first_batch = [("o1", "c1", "shipped", JUNE), ("o9", None, "shipped", JUNE)], [
        existing_customer,
        existing_customer,
        null_id_customer,
        ("c2",),
    ]
    second_batch = [("o2", "c1", "shipped", JUNE), (None, "c2", "shipped", JUNE)], [
        existing_customer,
        null_id_customer,
        ("c1", "p2"),
    ]
    for batch, (batch_rows, failing_log) in enumerate(
        [(first_batch, "customers"), (second_batch, "members"), (([], []), "customers")]
    ):
        tables = [
            made_up.table(spark, name, table_rows)
            for name, table_rows in zip(("shop_orders", "shop_customers"), batch_rows)
        ]
        stop_once(
            keyed_log,
            "write_buckets",
            lambda _, folder, *args, log=failing_log: f"_{log}/" in folder,
        )
        with pytest.raises(Stop):
            geography_refresh.refresh_fact(*tables, warehouse, batch)
        assert geography_refresh.refresh_fact(*tables, warehouse, batch)

    expected = [
        (2018, "shipped", None, "tarvel", 2, 1),
        (2018, "shipped", None, None, 2, 1),
    ]
    assert_rows(geography_refresh.read_fact(warehouse), expected)
