import math

import pytest

from martwright import filesystem
from martwright.plans import compaction, shop_files
from martwright.queries import cross_checks, files
from martwright.sinks.warehouse import Warehouse
from tests import made_up
from tests.comparison import assert_rows, connect, collect_rows


def append(warehouse: Warehouse, file_count: int) -> dict[str, int]:
    landed_files = [
        made_up.make_landed_file(
            file_id, f"{file_id}/shop_orders_dataset.csv", "id\n1\n1"
        )
        for file_id in range(file_count)
    ]
    return shop_files.append_new_files(
        made_up.table(warehouse.spark, "landed_files", landed_files), warehouse
    )


def test_compaction_preserves_totals_and_limits_file_count(spark, data_dir):
    report = collect_rows(files.loaded_table_compaction(spark, data_dir))
    totals = connect(data_dir).sql(
        cross_checks.expand_shared_ctes(
            "WITH ${loaded_totals} SELECT * FROM loaded_totals"
        )
    )
    assert_rows([row[:5] for row in report], totals.fetchall())
    assert all(
        files_after <= math.ceil(row_count / 25_000) and max_file_rows <= 50_000
        for _, row_count, *_, files_after, max_file_rows in report
    )


def test_compaction_is_atomic_and_allows_subsequent_appends(
    spark, warehouse, stop_once
):
    def get_layouts(schema_suffix: str):
        warehouses = (
            warehouse,
            Warehouse(spark, warehouse.schema + schema_suffix, warehouse.location),
        )
        return {
            compaction.layout_of(instance.batch_table("SHOP_ORDERS"))
            for instance in warehouses
        }

    assert [append(warehouse, file_count) for file_count in (1, 2)] == [
        {"SHOP_ORDERS": 2}
    ] * 2
    stop_once(
        filesystem,
        "write_note",
        lambda spark, path, *args: path.endswith("shop_orders/LOAD_BATCH=3/_COMPLETE"),
    )
    with pytest.raises(made_up.Stop):
        compaction.compact_tables(warehouse)
    assert get_layouts("_stopped") == {(4, 2, 2)}

    original_files = warehouse.read("SHOP_ORDERS").inputFiles()
    compaction.compact_tables(warehouse)
    compacted_files = warehouse.read("SHOP_ORDERS").inputFiles()
    assert compaction.compact_tables(warehouse) == {"SHOP_ORDERS": (4, 1, 4)}
    assert warehouse.read("SHOP_ORDERS").inputFiles() == compacted_files
    assert not any(filesystem.exists(spark, path) for path in original_files)
    assert append(warehouse, 3) == {"SHOP_ORDERS": 2} and get_layouts("_later") == {
        (6, 2, 4)
    }
