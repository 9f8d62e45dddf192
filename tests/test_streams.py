"""Check that each stream matches single-pass results across multiple micro-batches and a crash after a batch write."""

import json
import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from martwright import queries
from martwright.queries import cross_checks
from martwright.streaming import launch, weather
from tests import made_up
from tests.comparison import assert_matches_sql, assert_rows

NUM_BATCHES = 3


@pytest.fixture(scope="module")
def batched_dir(spark, tmp_path_factory) -> str:
    """Write each edge-case table as multiple files. Only landed_files is in order; other rows may be months late."""
    root = tmp_path_factory.mktemp("batched")
    tables = made_up.generate_edge_case_tables(seed=1)
    tables["landed_files"].sort(key=lambda row: (row[3], row[0]))
    for name, rows in tables.items():
        (root / f"{name}.parquet").mkdir()
        for batch in range(NUM_BATCHES):
            file = root / f"{name}.parquet" / f"{batch}.parquet"
            made_up.write_table(
                file,
                name,
                rows[
                    len(rows)
                    * batch
                    // NUM_BATCHES : len(rows)
                    * (batch + 1)
                    // NUM_BATCHES
                ],
            )
            os.utime(file, (1_600_000_000 + batch,) * 2)
    return str(root)


@pytest.fixture
def killed_and_resumed(monkeypatch):
    """Read one file per micro-batch, fail after the second batch is written but before it commits, then restart."""
    original_start = launch.start
    original_foreach_batch = DataStreamWriter.foreachBatch
    written_batch_ids = []

    def foreach_batch_with_failure(writer, process_batch):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            written_batch_ids.append(batch_id)
            if written_batch_ids == [0, 1]:
                raise made_up.Stop

        return original_foreach_batch(writer, process_and_fail_once)

    def start_with_restart(job, data_dir, warehouse):
        with pytest.raises(StreamingQueryException, match="Stop"):
            original_start(
                job, data_dir, warehouse, files_per_batch=1
            ).awaitTermination()
        return original_start(job, data_dir, warehouse, files_per_batch=1)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
    monkeypatch.setattr(launch, "start", start_with_restart)
    yield
    assert written_batch_ids == [0, 1, 1, 2]


@pytest.mark.usefixtures("killed_and_resumed")
@pytest.mark.parametrize(
    "name", [name for name in cross_checks.names() if name.startswith("stream_")]
)
def test_results_are_independent_of_batch_boundaries_and_restarts(
    spark, batched_dir, name
):
    assert_matches_sql(
        queries.by_name()[name](spark, batched_dir), cross_checks.sql(name), batched_dir
    )


def test_each_response_is_loaded_or_quarantined_exactly_once(
    spark, warehouse, batched_dir
):
    query = launch.start(
        "weather-load", batched_dir, warehouse, every="1 second", files_per_batch=2
    )
    query.processAllAvailable()
    query.stop()
    loaded_df, rejected_df = (
        warehouse.read(name)
        for name in (weather.RECORDS_TABLE, weather.RECORDS_QUARANTINE_TABLE)
    )
    source_df = spark.read.parquet(f"{batched_dir}/weather_responses.parquet")
    stored_ids_df = loaded_df.select("response_id").union(
        rejected_df.select("response_id")
    )
    assert_rows(stored_ids_df, source_df.select("response_id").collect())
    assert rejected_df.select(source_df.columns).exceptAll(source_df).isEmpty()


def make_history_rows(table_name: str, ids: range) -> list[tuple]:
    timestamp = "2018-06-15 12:00:00"
    make_row = {
        "shop_orders": lambda n: (f"o{n}", f"c{n}", "shipped", timestamp),
        "shop_customers": lambda n: (f"c{n}", f"p{n}", None, "tarvel"),
        "shop_order_reviews": lambda n: (
            f"r{n}",
            f"o{n}",
            5,
            None,
            None,
            None,
            timestamp,
        ),
        "weather_responses": lambda n: (
            n,
            "tarvel",
            datetime(2018, 6, 15),
            json.dumps(made_up.make_weather_response(city_id=n)),
        ),
    }[table_name]
    return list(map(make_row, ids))


def count_shuffled_and_written_rows(spark, action) -> int:
    """Run an action and return the total number of rows shuffled or written across its stages."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    submitted_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    stages = map(context.statusStore().lastStageAttempt, submitted_stage_ids)
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", ["weather-hourly", "order-review-match", "fact-geography"]
)
def test_single_row_batch_shuffles_and_writes_few_rows_despite_large_history(
    spark, warehouse, tmp_path, job
):
    _, streaming_tables, static_tables = launch.JOBS[job]
    for name in (*streaming_tables, *static_tables.values()):
        (tmp_path / f"{name}.parquet").mkdir()
        made_up.write_table(
            tmp_path / f"{name}.parquet/history.parquet",
            name,
            make_history_rows(name, range(3_000)),
        )
    name = streaming_tables[-1]
    made_up.write_table(
        tmp_path / "late.parquet", name, make_history_rows(name, range(7, 8))
    )

    def ingest_late_row():
        os.link(tmp_path / "late.parquet", tmp_path / f"{name}.parquet/late.parquet")
        query.processAllAvailable()

    query = launch.start(job, str(tmp_path), warehouse, every="0 seconds")
    try:
        query.processAllAvailable()
        assert 0 < count_shuffled_and_written_rows(spark, ingest_late_row) < 50
    finally:
        query.stop()
