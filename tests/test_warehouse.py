from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from martwright import filesystem, scratch
from martwright.errors import JobError, MissingInputError
from martwright.session import create_report_df
from martwright.sinks.warehouse import PeriodTable, Warehouse
from tests.comparison import assert_rows
from tests.made_up import Stop


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse location under another schema to simulate a session with an empty catalog."""
    return Warehouse(warehouse.spark, f"{warehouse.schema}_again", warehouse.location)


def update(table: PeriodTable, rows: list[tuple], periods: list[str]) -> None:
    df = create_report_df(table.spark, rows, "id int, period string")
    table.begin_update(df.schema)
    table.finish_update(df, periods)


def test_replace_overwrites_all_rows_and_can_read_from_same_table(spark, warehouse):
    table = warehouse.table("T")
    assert table.replace(spark.range(50)) == 50
    assert table.replace(table.read().where("id < 2")) == 2
    assert table.replace(table.read().selectExpr("string(id) AS `a.b c`")) == 2
    assert_rows(
        spark.sql(f"SELECT `a.b c` FROM {warehouse.schema}.T"), [("0",), ("1",)]
    )
    assert_rows(reopen_warehouse(warehouse).read("T"), [("0",), ("1",)])


def test_partial_write_failure_preserves_existing_table(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(1))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(0, 100, 1, 1).selectExpr(
                "if(id < 90, id, raise_error('lost')) AS id"
            ),
            10,
        )
    assert_rows(table.read(), [(0,)])
    assert_rows(reopen_warehouse(warehouse).read("t"), [(0,)])


def test_failure_before_commit_preserves_previous_version(spark, warehouse, stop_once):
    warehouse.table("t").replace(spark.range(1))
    stop_once(filesystem, "write_note")
    with pytest.raises(Stop):
        warehouse.table("t").replace(spark.range(5))
    assert_rows(warehouse.read("t"), [(0,)])


def test_rewriting_batch_overwrites_its_rows_and_supports_schema_evolution(
    spark, warehouse
):
    table = warehouse.batch_table("t")
    table.write(spark.range(1), 1)
    table.write(spark.range(9), 2)
    table.write(spark.sql("SELECT 'x' AS note, 5L AS id"), 2)
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert_rows(instance.read("t"), [(0, None, 1), (5, "x", 2)])
        assert instance.batch_table("t").last_batch() == 2


def test_update_rewrites_only_affected_partitions(warehouse):
    table = warehouse.period_table("t")
    update(table, [(1, "2017"), (2, "2018"), (3, "2019")], [])
    unaffected_files = {path for path in table.read().inputFiles() if "=2017" in path}
    update(table, [(20, "2018"), (4, "2020")], ["2018", "2019"])
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert_rows(instance.read("t"), [(1, "2017"), (20, "2018"), (4, "2020")])


def test_uncommitted_update_is_invisible_and_rolled_back_by_next_update(
    warehouse, stop_once
):
    update(warehouse.period_table("t"), [(1, "2017"), (2, "2018")], [])
    stop_once(PeriodTable, "_register_partitions")
    with pytest.raises(Stop):
        update(warehouse.period_table("t"), [(9, "2019")], ["2018"])

    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert_rows(instance.read("t"), [(1, "2017"), (2, "2018")])
    table = reopen_warehouse(warehouse).period_table("t")
    update(table, [(10, "2017")], ["2017"])
    assert_rows(table.read(), [(10, "2017"), (2, "2018")])


def test_different_table_types_cannot_share_a_name(spark, warehouse):
    warehouse.table("t").replace(spark.range(1))
    with pytest.raises(JobError, match="another kind of load"):
        warehouse.batch_table("t").write(spark.range(1), 1)


def test_reading_nonexistent_table_raises_missing_input_error(warehouse):
    with pytest.raises(MissingInputError):
        warehouse.read("t")


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    saved_df = scratch.save(spark.range(3))
    entries_before = set(filesystem.list_directory(spark, checkpoint_dir))
    with scratch.Scratch(spark) as scratch_space:
        assert all(
            checkpoint_dir in path for path in scratch_space.save(saved_df).inputFiles()
        )
    assert (
        set(filesystem.list_directory(spark, checkpoint_dir)) == entries_before
        and saved_df.count() == 3
    )


def test_scratch_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        scratch.new_folder(mock_spark, "anything")
