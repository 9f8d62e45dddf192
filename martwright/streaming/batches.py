"""Run a table update for each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright import scratch
from martwright.sinks.warehouse import Warehouse


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    query_name: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query. Spark can replay the last batch on restart, so ``process_batch`` must be idempotent.

    The checkpoint is stored in the warehouse, because batch IDs are only meaningful together with its tables.
    Scratch data saved by a batch is deleted when that batch ends.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.job(warehouse.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.queryName(f"{warehouse.schema}.{query_name}")
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/_checkpoints/{query_name}")
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )
