"""Handle malformed CSV records: fail the job in strict mode, otherwise quarantine and count them."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.errors import UnreadableValueError

log = logging.getLogger(__name__)


def raise_if_malformed(malformed: DataFrame) -> None:
    """Raise if ``malformed`` is not empty. Expects ``csv_content.malformed_records`` output with a ``path`` column."""
    if record := malformed.first():
        raise UnreadableValueError(
            f"Record {record.record_number} of {record.path} is malformed ({record.reason})."
        )


def set_aside(
    malformed: DataFrame, store: Callable[[DataFrame], int], place: str
) -> int:
    """Quarantine records using ``store`` and return the count it reports, logging a warning if nonzero."""
    if count := store(malformed):
        log.warning("%d malformed records were set aside in %s", count, place)
    return count
