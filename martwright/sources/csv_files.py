"""Read CSV files that share a header using Spark's built-in reader."""

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from martwright.errors import MissingInputError
from martwright.functions.encoding import UTF_8
from martwright.functions.names import column
from martwright.functions.text import null_if_missing
from martwright.operators.cleaning import select_by_name

# RFC 4180: a header line, with embedded quotes escaped by doubling rather than with a backslash.
STANDARD_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    missing_markers: Iterable[str] = (),
    charset: str = UTF_8,
) -> DataFrame:
    """Read ``columns`` (default: all) from a CSV file or folder as strings.

    Empty fields and ``missing_markers`` become null. Columns are selected by header name, because Spark applies an
    explicit schema by position. A mismatched header fails the read rather than misaligning columns; use
    ``csv_content`` for mixed headers. Multiline fields are supported, so each file is read by a single task; use
    ``large_csv`` to split files that are too large for that.
    """
    try:
        reader = spark.read.options(**STANDARD_CSV_OPTIONS, recursiveFileLookup=True)
        df = reader.csv(path, multiLine=True, enforceSchema=False, encoding=charset)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"There is no CSV file at {path}.") from error
        raise
    df = select_by_name(df, columns or df.columns, f"The CSV at {path}")
    return df.select(
        *(
            null_if_missing(column(name), missing_markers).alias(name)
            for name in df.columns
        )
    )
