"""Passenger pipeline: read four columns with declared types, clean them and export the result."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright import filesystem, scratch
from martwright.errors import JobError, MissingColumnError, MissingInputError
from martwright.functions.encoding import UTF_8
from martwright.functions.numbers import floor_to_multiple, plain_float
from martwright.functions.text import in_domain, null_if_missing, relabel
from martwright.operators.cleaning import (
    convert_columns,
    fill_with_mean,
    select_by_name,
)
from martwright.sinks.csv_files import write_csv
from martwright.sinks.folders import MALFORMED_FOLDER, replace_folder
from martwright.sinks.quarantine import raise_if_malformed, set_aside
from martwright.sinks.warehouse import Warehouse
from martwright.sources import csv_content
from martwright.sources.csv_files import read_csv
from martwright.sources.deliveries import Feed
from martwright.sources.large_csv import read_parts
from martwright.sources.listing import list_files_at_path

log = logging.getLogger(__name__)

# Required columns as spelled in the CSV header, and the accepted values of the two categorical columns.
REQUIRED_HEADERS = ("Name", "Sex", "Age", "Survived")
SEXES = ("male", "female")
SURVIVAL_LABELS = {0: "No", 1: "Yes"}

PASSENGERS_TABLE = "PASSENGERS"
REJECTED_FILES_TABLE = "PASSENGER_FILES_REJECTED"
MALFORMED_TABLE = "PASSENGER_RECORDS_MALFORMED"
PASSENGER_FEED = Feed({"passengers.csv": PASSENGERS_TABLE}, UTF_8)

_REQUIRED_COLUMNS = [header.lower() for header in REQUIRED_HEADERS]

known_sex = partial(in_domain, domain=SEXES)
survival_code = partial(relabel, labels={str(code): code for code in SURVIVAL_LABELS})


def with_declared_types(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the four string columns to their declared types. Missing-value markers and invalid categories become null.

    A non-numeric age also becomes null, or fails the job if ``strict`` is set.
    """
    normalized_df = rows.withColumns(
        {name: null_if_missing(F.col(name)) for name in _REQUIRED_COLUMNS}
    )
    categorical_exprs = {
        "sex": known_sex(F.col("sex")),
        "survived": survival_code(F.col("survived")),
    }
    return convert_columns(
        normalized_df, {"age": plain_float(F.col("age"))}, strict
    ).withColumns(categorical_exprs)


def clean_passengers(passengers: DataFrame, strict: bool = False) -> DataFrame:
    """Select the required columns, impute missing ages with the mean and label survival as ``No`` or ``Yes``."""
    return (
        select_by_name(passengers, _REQUIRED_COLUMNS, "The passenger list")
        .transform(with_declared_types, strict)
        .transform(fill_with_mean, ["age"])
        .withColumn("survived", relabel(F.col("survived"), SURVIVAL_LABELS))
    )


def _missing_columns() -> Column:
    header = F.coalesce("header", F.array())
    return F.filter(
        F.lit(list(REQUIRED_HEADERS)),
        lambda name: ~F.array_contains(header, F.upper(name)),
    )


def _missing_columns_error(path: str, missing_columns: list[str]) -> MissingColumnError:
    return MissingColumnError(f"{path} lacks the columns {', '.join(missing_columns)}.")


def export_clean(
    spark: SparkSession,
    source: str,
    target: str,
    strict: bool = False,
    pattern: str = "*.csv",
) -> int:
    """Clean the passenger CSV at ``source``, overwrite the ``target`` directory and return the output row count.

    ``source`` is a file of any size, or a directory of files matching ``pattern``. Malformed records are quarantined
    as JSON in ``_malformed`` under the target. With ``strict``, they fail the job before any output is written.
    """
    if f"{filesystem.qualify_path(spark, source)}/".startswith(
        f"{filesystem.qualify_path(spark, target)}/"
    ):
        raise JobError(f"Replacing {target} would destroy the input {source}.")
    with scratch.job(spark) as scratch_space:
        parts = read_parts(
            list_files_at_path(spark, source, pattern)
        ).withColumnRenamed("relative_path", "path")
        invalid_file_expr = F.min(
            F.when(F.size(_missing_columns()) > 0, F.struct("path", _missing_columns()))
        )
        files = scratch_space.save(csv_content.split_files(parts, UTF_8))
        line_count, invalid_file = files.agg(
            F.sum(F.size("lines")), invalid_file_expr
        ).first()
        if line_count is None:
            raise MissingInputError(f"There is no CSV file at {source}.")
        if invalid_file:
            raise _missing_columns_error(*invalid_file)
        observation = Observation()
        valid_df = scratch_space.save(
            csv_content.records(files, _REQUIRED_COLUMNS).observe(
                observation, F.count("*").alias("records")
            )
        )
        has_malformed = observation.get["records"] < line_count
        malformed_df = csv_content.malformed_records(files, ["path"])
        if has_malformed and strict:
            raise_if_malformed(malformed_df)
        row_count = write_csv(
            clean_passengers(valid_df, strict).toDF(*REQUIRED_HEADERS), target
        )
        if has_malformed:
            quarantine_path = f"{target}/{MALFORMED_FOLDER}"
            set_aside(
                malformed_df,
                partial(replace_folder, folder=quarantine_path, file_format="json"),
                quarantine_path,
            )
        return row_count


def read_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``export_clean`` and restore its column types."""
    return read_csv(spark, folder, _REQUIRED_COLUMNS).withColumn(
        "age", F.col("age").cast("float")
    )


def load_files(
    deliveries: DataFrame | str, warehouse: Warehouse, strict: bool = False
) -> int:
    """Overwrite ``PASSENGERS`` with the typed records of all current passenger files and return its row count.

    Column order may differ between files. A file missing a required column is rejected entirely and recorded, with
    its missing columns, in ``PASSENGER_FILES_REJECTED``. Malformed records go to ``PASSENGER_RECORDS_MALFORMED``.
    With ``strict``, either problem fails the job after it is recorded.
    """
    is_rejected = F.size("missing_columns") > 0
    with PASSENGER_FEED.opened(warehouse.spark, deliveries) as files:
        files = files.withColumn("missing_columns", _missing_columns())
        rejected_table = warehouse.table(REJECTED_FILES_TABLE)
        quarantine = warehouse.table(MALFORMED_TABLE)
        rejected_files = csv_content.first_chunk_per_file(files).where(is_rejected)
        if rejected_count := rejected_table.replace(
            rejected_files.select("file_id", "path", "missing_columns")
        ):
            if strict:
                raise _missing_columns_error(
                    *rejected_table.read().drop("file_id").first()
                )
            log.warning(
                "%d passenger files lack a kept column; see %s",
                rejected_count,
                rejected_table.name,
            )
        malformed_df = csv_content.malformed_records(
            files.where(~is_rejected), ["path", "file_id"]
        )
        if set_aside(malformed_df, quarantine.replace, quarantine.name) and strict:
            raise_if_malformed(malformed_df)
        valid_df = csv_content.records(
            files.where(~is_rejected), _REQUIRED_COLUMNS, ["file_id"]
        )
        return warehouse.table(PASSENGERS_TABLE).replace(with_declared_types(valid_df))


def summarize_survival(passengers: DataFrame) -> DataFrame:
    """Aggregate passenger counts and survival rate by sex and ten-year age band. Missing ages are not imputed."""
    outcome = survival_code(F.col("survived"))
    return passengers.groupBy(
        known_sex(F.col("sex")).alias("sex"),
        floor_to_multiple(F.col("age"), 10).alias("age_band"),
    ).agg(
        F.count("*").alias("passenger_count"),
        F.count(outcome).alias("known_outcomes"),
        F.count_if(outcome == 1).alias("survivors"),
        F.avg(outcome).alias("survival_rate"),
    )
