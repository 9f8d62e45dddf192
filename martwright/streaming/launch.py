"""Start a streaming job by name, reading from a directory of source tables that receive new files over time."""

from pyspark.sql.streaming import StreamingQuery

from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_table, stream_table
from martwright.streaming import files, orders, weather

# Job name -> (job function, streaming source tables, static source tables keyed by parameter name).
JOBS = {
    "file-ingest": (files.ingest_files, ["landed_files"], {}),
    "weather-load": (weather.load_records, ["weather_responses"], {}),
    "weather-latest": (weather.keep_latest, ["weather_responses"], {}),
    "weather-hourly": (weather.keep_hourly, ["weather_responses"], {}),
    "weather-outages": (weather.watch_outages, ["weather_responses"], {}),
    "fact-geography": (
        orders.keep_geography_fact,
        ["shop_orders"],
        {"customers": "shop_customers"},
    ),
    "order-review-match": (
        orders.match_reviews,
        ["shop_orders", "shop_order_reviews"],
        {},
    ),
}


def start(
    job: str,
    data_dir: str,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a job, or resume it if it has run on this warehouse before."""
    start_job, streaming_sources, static_sources = JOBS[job]
    streams = [
        stream_table(warehouse.spark, data_dir, name, files_per_batch)
        for name in streaming_sources
    ]
    static_tables = {
        parameter: read_table(warehouse.spark, data_dir, name)
        for parameter, name in static_sources.items()
    }
    return start_job(*streams, **static_tables, warehouse=warehouse, every=every)
