"""Ingest marketplace files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright import scratch
from martwright.plans import shop_files
from martwright.plans.shop_tables import SHOP_FEED
from martwright.sinks.warehouse import Warehouse
from martwright.sources.deliveries import Feed
from martwright.streaming.batches import for_each_batch


def ingest_files(
    arrivals: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    feed: Feed = SHOP_FEED,
) -> StreamingQuery:
    """For each path listed in the feed, append the first file that contains records to its table, exactly once.

    Each micro-batch is loaded through the ledger, which is the only state, so a replayed batch finds no new files.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize the micro-batch: it does not support column pruning, and the load scans file names several times.
        shop_files.append_new_files(
            scratch.save(batch_df), warehouse, feed, earliest=True
        )

    return for_each_batch(
        feed.listed(arrivals), process_batch, warehouse, "file_ingest", every
    )
