"""Write CSV files that are compatible with other tools."""

from pyspark.sql import DataFrame

from martwright.sinks.folders import replace_folder
from martwright.sources.csv_files import STANDARD_CSV_OPTIONS


def write_csv(df: DataFrame, folder: str, max_records_per_file: int = 500_000) -> int:
    """Overwrite a directory with UTF-8 CSV files, each with a header, and return the number of rows written.

    Nulls and empty strings become empty fields. Leading and trailing whitespace, which Spark trims by default, is
    preserved. Multiline fields make the files unsplittable, so ``max_records_per_file`` limits each read task's input.
    """
    options = {
        **STANDARD_CSV_OPTIONS,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": max_records_per_file,
    }
    return replace_folder(df, folder, "csv", **options)
