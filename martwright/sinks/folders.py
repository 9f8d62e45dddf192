"""Safely overwrite user-specified output directories."""

from pyspark.sql import DataFrame

from martwright import filesystem
from martwright.errors import JobError
from martwright.sinks.metrics import write_with_row_count

# Output subdirectory where a job can quarantine malformed records. Spark's readers ignore it.
MALFORMED_FOLDER = "_malformed"
# Name prefixes of all entries that a write creates in its output directory.
_WRITTEN_BY_SPARK = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    MALFORMED_FOLDER,
)


def replace_folder(rows: DataFrame, folder: str, file_format: str, **options) -> int:
    """Overwrite the previous output in ``folder`` and return the number of rows written.

    Overwriting clears the directory, so any other content raises ``JobError`` to prevent data loss from a mistyped path.
    """
    names = filesystem.list_directory(rows.sparkSession, folder)
    if unexpected_names := [
        name for name in names if not name.startswith(_WRITTEN_BY_SPARK)
    ]:
        raise JobError(
            f"{folder} cannot be replaced, since {unexpected_names[0]} in it is not the output of an earlier run."
        )
    return write_with_row_count(
        rows, lambda writer: writer.save(folder, file_format, "overwrite", **options)
    )
