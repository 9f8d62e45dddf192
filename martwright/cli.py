"""The command line: one command per job, for a person or a scheduler to call.

A job that stops on purpose prints its reason and exits with status 1.
"""

import argparse
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright import queries, scratch
from martwright.errors import DataTestError, JobError
from martwright.operators.sizing import MEGABYTE
from martwright.plans import (
    build,
    compaction,
    delivery_checks,
    geography_refresh,
    order_versions,
    passengers,
    shop_files,
    shop_tables,
    strict_publish,
    weather_loads,
)
from martwright.plans.shop_tables import SHOP_FEED
from martwright.session import build_session, create_report_df
from martwright.sinks.warehouse import Warehouse
from martwright.sources import archives, large_csv
from martwright.sources.deliveries import Feed, read_delivery_folder
from martwright.sources.tables import read_table, read_tables
from martwright.sources.weather_service import WeatherService
from martwright.streaming import launch

API_KEY_VARIABLE = "WEATHER_API_KEY"

CommandResult = DataFrame | Mapping[str, object]


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.schema, args.location)


def _build_feed(args: Namespace) -> Feed:
    given = (entry.partition("=") for entry in args.file)
    files = {
        name: (table or name.removesuffix(".csv")).upper() for name, _, table in given
    }
    return Feed(
        files or SHOP_FEED.files,
        args.charset,
        shop_tables.TABLE_COLUMNS if args.quarantine_headerless else None,
    )


def _read_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_delivery_folder(spark, args.deliveries, args.exclude)


def _read_weather_responses(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.data_dir:
        return read_table(warehouse.spark, args.data_dir, weather_loads.RESPONSES_TABLE)
    return warehouse.read(weather_loads.RESPONSES_TABLE)


def clean_passengers(spark: SparkSession, args: Namespace) -> CommandResult:
    """Keep four columns of a passenger CSV, fill missing ages, relabel survival and write CSV."""
    return {
        "rows": passengers.export_clean(spark, args.source, args.target, args.strict)
    }


def load_passengers(spark: SparkSession, args: Namespace) -> CommandResult:
    """Replace the passenger table by the typed records of all delivered passenger files."""
    return {
        "rows": passengers.load_files(
            args.deliveries, _warehouse(spark, args), args.strict
        )
    }


def fetch_weather(spark: SparkSession, args: Namespace) -> CommandResult:
    """Ask the weather service for some cities, or those of all loaded customers, and land the raw replies."""
    if API_KEY_VARIABLE not in os.environ:
        raise JobError(f"Set {API_KEY_VARIABLE} to the key for the weather service.")
    service = WeatherService(
        args.endpoint,
        os.environ[API_KEY_VARIABLE],
        requests_per_second=args.requests_per_second,
    )
    warehouse = _warehouse(spark, args)
    if args.city:
        cities = create_report_df(spark, [(city,) for city in args.city], "city string")
    else:
        cities = warehouse.read("SHOP_CUSTOMERS").select("customer_city")
    return {"replies": weather_loads.ingest_responses(cities, service, warehouse)}


def load_weather(spark: SparkSession, args: Namespace) -> CommandResult:
    """Validate and flatten raw replies, save them as CSV and replace the weather table from that."""
    warehouse = _warehouse(spark, args)
    responses = _read_weather_responses(warehouse, args)
    return weather_loads.load_responses(
        responses, args.csv_folder, warehouse, args.table, args.strict
    )._asdict()


def load_weather_files(spark: SparkSession, args: Namespace) -> CommandResult:
    """Replace the weather table by the records of all delivered weather files."""
    return {
        "rows": weather_loads.load_delivered_csv(
            args.deliveries, _warehouse(spark, args), args.table, args.strict
        )
    }


def merge_weather(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge raw replies into the weather history, so that repeats vanish and corrections win."""
    warehouse = _warehouse(spark, args)
    responses = _read_weather_responses(warehouse, args)
    return {
        "periods changed": weather_loads.merge_history(
            responses, warehouse, args.batch, args.period
        )
    }


def extract(spark: SparkSession, args: Namespace) -> CommandResult:
    """Unpack every ZIP archive below a folder into a folder of its own."""
    return archives.extract_archives(
        archives.find_archives(spark, args.source), args.source, args.target
    )


def split_csv(spark: SparkSession, args: Namespace) -> CommandResult:
    """Cut large CSV files at record boundaries into parts that the other commands read in parallel."""
    return large_csv.split_csv_files(
        spark, args.source, args.target, args.part_megabytes * MEGABYTE
    )


def transcode(spark: SparkSession, args: Namespace) -> CommandResult:
    """Store a UTF-8 copy of each listed ISO-8859-1 file."""
    return delivery_checks.transcode(
        _read_deliveries(spark, args), args.target, _build_feed(args)
    )


def check_deliveries(spark: SparkSession, args: Namespace) -> CommandResult:
    """Show the listed files that are missing, empty or partly malformed; fail if any is missing or empty."""
    report = delivery_checks.check_completeness(
        _read_deliveries(spark, args), _build_feed(args)
    )
    findings = scratch.save(
        report.where("status != 'ok' OR malformed_count > 0")
    ).orderBy("folder", "base_name")
    if not findings.where("status != 'ok'").isEmpty():
        raise DataTestError("Some listed files are missing or empty.", findings)
    return findings


def plan_load(spark: SparkSession, args: Namespace) -> CommandResult:
    """Show which files append-files would load, skip or ignore."""
    ledger = shop_files.read_ledger(_warehouse(spark, args))
    return delivery_checks.plan_file_routing(
        _read_deliveries(spark, args), ledger, _build_feed(args)
    ).orderBy("path")


def check_freshness(spark: SparkSession, args: Namespace) -> CommandResult:
    """Show whether each table's files still arrive and get appended; fail if not."""
    now = datetime.now(UTC).replace(tzinfo=None)
    ledger = shop_files.read_ledger(_warehouse(spark, args))
    report = delivery_checks.freshness(
        _read_deliveries(spark, args),
        ledger,
        now,
        _build_feed(args),
        timedelta(days=args.days),
    )
    report = scratch.save(report).orderBy("table_name")
    if not report.where("status != 'fresh'").isEmpty():
        raise DataTestError("Some tables are not fresh.", report)
    return report


def load_files(spark: SparkSession, args: Namespace) -> CommandResult:
    """Replace one table per kind of listed file."""
    load = (
        shop_files.replace_with_inferred_types
        if args.infer_types
        else shop_files.replace_tables
    )
    return load(
        _read_deliveries(spark, args),
        _warehouse(spark, args),
        _build_feed(args),
        args.skip_empty,
        rows_per_file=args.rows_per_file,
    )


def append_files(spark: SparkSession, args: Namespace) -> CommandResult:
    """Append the listed files that the ledger does not know yet."""
    arrivals = _read_deliveries(spark, args)
    warehouse = _warehouse(spark, args)
    loaded = shop_files.append_new_files(
        arrivals, warehouse, _build_feed(args), rows_per_file=args.rows_per_file
    )
    return loaded or {"new files": 0}


def compact_tables(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge the small files that append-files has left into a few of bounded size."""
    return compaction.compact_tables(
        _warehouse(spark, args), _build_feed(args), args.rows_per_file
    )


def merge_orders(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge delivered order files into the merged orders table, by order id."""
    warehouse = _warehouse(spark, args)
    if args.start_from:
        order_versions.init_merged_orders(warehouse.read(args.start_from), warehouse)
    return {
        "months changed": order_versions.merge_order_files(
            args.deliveries, warehouse, args.batch
        )
    }


def build_models(spark: SparkSession, args: Namespace) -> CommandResult:
    """Build the staging and intermediate views and replace the two fact tables."""
    options = {
        "source_zone": args.source_zone,
        "strict": args.strict,
        "select": args.select,
    }
    return build.build_report(
        build.build_models(
            _warehouse(spark, args), args.orders, args.customers, **options
        )
    )


def test_models(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run the data tests on the built geography fact; fail if one of severity error does."""
    return build.run_model_tests(_warehouse(spark, args), args.store_failures)


def files_to_facts(spark: SparkSession, args: Namespace) -> CommandResult:
    """Load the delivered orders and customers, build the models and test them."""
    arrivals = _read_deliveries(spark, args)
    warehouse = _warehouse(spark, args)
    return build.files_to_facts(
        arrivals, warehouse, args.source_zone, _build_feed(args), args.strict
    ).test_report


def publish_deliveries(spark: SparkSession, args: Namespace) -> CommandResult:
    """Keep out every delivery that has a fault, and load, build and test from the others."""
    options = {
        "stop_on_fault": args.stop_on_fault,
        "source_zone": args.source_zone,
        "feed": _build_feed(args),
    }
    result = strict_publish.publish_valid_deliveries(
        _read_deliveries(spark, args), _warehouse(spark, args), **options
    )
    if result.test_report is not None:
        _show_result(result.test_report, args.rows)
    return result.outcomes.orderBy("folder")


def refresh_facts(spark: SparkSession, args: Namespace) -> CommandResult:
    """Reopen a built warehouse from its folder alone, and replace the two facts from its stored views."""
    return build.refresh_facts(Warehouse.reopen(spark, args.folder))


def refresh_geography(spark: SparkSession, args: Namespace) -> CommandResult:
    """Add a batch of new orders and customers, given as source tables, to the incrementally kept geography fact."""
    warehouse = _warehouse(spark, args)
    new_rows = read_tables(spark, args.data_dir, "shop_orders", "shop_customers")
    geography_refresh.refresh_fact(*new_rows, warehouse, args.batch)
    return geography_refresh.read_fact(warehouse)


def export_sources(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write the loaded marketplace tables, typed, to a folder of source tables that queries can run on."""
    warehouse = _warehouse(spark, args)
    return {
        table: shop_tables.export_source(warehouse, table, args.data_dir)
        for table in args.tables
    }


def query(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a mart, audit or estimate on a folder of source tables."""
    result = queries.by_name()[args.name](spark, args.data_dir)
    return (
        {"rows": _warehouse(spark, args).table(args.save_as).replace(result)}
        if args.save_as
        else result
    )


def stream(spark: SparkSession, args: Namespace) -> CommandResult:
    """Start or resume a streaming job on the files that appear in a folder of source tables."""
    running = launch.start(
        args.job,
        args.data_dir,
        _warehouse(spark, args),
        args.every,
        args.files_per_batch,
    )
    running.awaitTermination()
    return {"last batch": running.lastProgress and running.lastProgress["batchId"]}


def _strict_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on unreadable input instead of setting it aside",
    )


def _feed_options(parser: ArgumentParser) -> None:
    listing = "a file name to take instead of the nine usual ones; its table defaults to its stem (repeatable)"
    parser.add_argument(
        "--file", action="append", default=[], metavar="NAME[=TABLE]", help=listing
    )
    parser.add_argument(
        "--charset",
        default=SHOP_FEED.charset,
        help="the files' charset (default: %(default)s)",
    )
    parser.add_argument(
        "--exclude",
        metavar="REGEX",
        help="pass over the files in whose relative path this is found",
    )
    headerless = (
        "set a file aside whole if its first line names none of its table's columns"
    )
    parser.add_argument("--quarantine-headerless", action="store_true", help=headerless)


def _file_size_option(parser: ArgumentParser) -> None:
    limit = "the most rows in one written file (default: %(default)s)"
    parser.add_argument(
        "--rows-per-file", type=int, default=shop_files.CHUNK_ROWS, help=limit
    )


def _zone_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source-zone",
        default="UTC",
        help="the zone of the source's times (default: %(default)s)",
    )


def _batch_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch",
        type=int,
        required=True,
        help="this batch's number; give the same one on a rerun",
    )


def _responses_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data-dir",
        help="take weather_responses from this folder instead of from the schema",
    )


def _weather_table_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table",
        default=weather_loads.WEATHER_TABLE,
        help="the target table (default: %(default)s)",
    )


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="martwright",
        description="Load raw feeds, model them into marts and test the result.",
    )
    parser.add_argument(
        "--schema",
        default="martwright",
        help="the schema to read and write (default: %(default)s)",
    )
    parser.add_argument(
        "--location",
        help="the folder of the schema's tables (default: inside Spark's warehouse)",
    )
    parser.add_argument(
        "--master", help="the Spark master (default: as submitted, else local)"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=40,
        help="how many rows of a result to print (default: 40)",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, positionals: str = "", *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        sub = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(run=job)
        for name in positionals.split():
            sub.add_argument(name)
        for add_option in options:
            add_option(sub)
        return sub

    command(clean_passengers, "source target", _strict_option)
    command(load_passengers, "deliveries", _strict_option)

    sub = command(fetch_weather, "endpoint")
    sub.add_argument("--city", action="append", help="a city to ask for (repeatable)")
    sub.add_argument(
        "--requests-per-second",
        type=float,
        default=1,
        help="across all tasks (default: %(default)s)",
    )
    command(
        load_weather,
        "csv_folder",
        _responses_option,
        _weather_table_option,
        _strict_option,
    )
    command(load_weather_files, "deliveries", _weather_table_option, _strict_option)
    sub = command(merge_weather, "", _responses_option, _batch_option)
    sub.add_argument(
        "--period",
        choices=["year", "month", "day"],
        default="month",
        help="the history's partitions",
    )

    command(extract, "source target")
    sub = command(split_csv, "source target")
    sub.add_argument(
        "--part-megabytes", type=int, default=large_csv.PART_BYTES // MEGABYTE
    )
    command(transcode, "deliveries target", _feed_options)
    command(check_deliveries, "deliveries", _feed_options)
    command(plan_load, "deliveries", _feed_options)
    sub = command(check_freshness, "deliveries", _feed_options)
    sub.add_argument(
        "--days",
        type=float,
        default=7,
        help="the longest silence or wait (default: %(default)s)",
    )
    sub = command(load_files, "deliveries", _feed_options, _file_size_option)
    sub.add_argument(
        "--skip-empty",
        action="store_true",
        help="leave a table without records as it is",
    )
    sub.add_argument(
        "--infer-types",
        action="store_true",
        help="store numbers as numbers instead of as text",
    )
    command(append_files, "deliveries", _feed_options, _file_size_option)
    command(compact_tables, "", _feed_options, _file_size_option)
    sub = command(merge_orders, "deliveries", _batch_option)
    sub.add_argument(
        "--start-from",
        metavar="TABLE",
        help="first reset the merged table to a copy of this one",
    )

    sub = command(build_models, "", _zone_option, _strict_option)
    sub.add_argument("--orders", default="SHOP_ORDERS", metavar="[SCHEMA.]TABLE")
    sub.add_argument("--customers", default="SHOP_CUSTOMERS", metavar="[SCHEMA.]TABLE")
    sub.add_argument(
        "--select",
        nargs="+",
        choices=build.MODEL_DEPENDENCIES,
        default=list(build.MODEL_DEPENDENCIES),
        metavar="MODEL",
    )
    sub = command(test_models)
    sub.add_argument(
        "--store-failures",
        action="store_true",
        help=f"write the failing rows to {build.TEST_FAILURES_TABLE}",
    )
    command(files_to_facts, "deliveries", _feed_options, _zone_option, _strict_option)
    sub = command(publish_deliveries, "deliveries", _feed_options, _zone_option)
    sub.add_argument(
        "--stop-on-fault",
        action="store_true",
        help="publish nothing if any delivery has a fault",
    )
    command(refresh_facts, "folder")
    command(refresh_geography, "data_dir", _batch_option)

    sub = command(export_sources, "data_dir")
    sub.add_argument(
        "--tables",
        nargs="+",
        choices=SHOP_FEED.tables,
        default=SHOP_FEED.tables,
        metavar="TABLE",
    )
    sub = command(query)
    sub.add_argument("name", choices=queries.by_name(), metavar="name")
    sub.add_argument("data_dir")
    sub.add_argument(
        "--save-as",
        metavar="TABLE",
        help="replace this table by the result instead of printing it",
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name:30}{_get_docstring_summary(function)}"
        for name, function in queries.by_name().items()
    )
    sub = command(stream)
    sub.add_argument("job", choices=launch.JOBS)
    sub.add_argument("data_dir")
    sub.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch this often, as in '1 minute'",
    )
    sub.add_argument(
        "--files-per-batch", type=int, help="the most source files in one batch"
    )
    return parser


def _show_result(outcome: CommandResult, rows: int) -> None:
    if isinstance(outcome, DataFrame):
        outcome.show(rows, truncate=80)
    else:
        for name, value in outcome.items():
            print(f"{name}: {value}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch.job(spark):
        try:
            _show_result(args.run(spark, args), args.rows)
        except JobError as error:
            if isinstance(error, DataTestError):
                _show_result(error.report, args.rows)
            print(f"martwright: {error}", file=sys.stderr)
            return 1
    return 0
