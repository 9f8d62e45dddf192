"""Column expressions for timestamps without a time zone (``timestamp_ntz``).

These avoid ``date_trunc``, ``date_format`` and ``timestampdiff``, which convert through the session time zone and shift
values that fall in a daylight-saving gap. Expressions used in stored views are returned as SQL strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.names import identifier, string_literal

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
UNKNOWN_PERIOD = "unknown"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
_PERIOD_LENGTHS = {
    "year": len("yyyy"),
    "month": len("yyyy-MM"),
    "day": len("yyyy-MM-dd"),
}


def parse_time_sql(col_name: str) -> str:
    return rf"if({identifier(col_name)} RLIKE r'\A{_DATE} {_TIME_OF_DAY}\z', try_cast({identifier(col_name)} AS timestamp_ntz), NULL)"


def parse_time(col_name: str) -> Column:
    """Parse a column strictly as ``yyyy-MM-dd HH:mm:ss``; return null for other formats and invalid dates."""
    return F.expr(parse_time_sql(col_name))


def parse_iso_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or an offset to a UTC ``timestamp_ntz``; return null for other text."""
    instant = F.when(
        text.rlike(rf"\A{_DATE}T{_TIME_OF_DAY}{_OFFSET}\z"), text.try_cast("timestamp")
    )
    return from_unix_seconds(F.unix_seconds(instant))


def to_iso_instant(utc_timestamp: Column) -> Column:
    """A UTC wall clock as text of the form ``2018-03-04T05:06:07Z``."""
    return F.concat(
        F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def convert_zone_sql(
    timestamp_sql: str, source_zone: str | None, target_zone: str
) -> str:
    """Return SQL that converts a timestamp from ``source_zone`` to ``target_zone`` with second precision.

    A ``source_zone`` of ``None`` means the session time zone. ``convert_timezone`` gives the same result, but looks up
    both zones for every row.
    """
    instant_sql = f"timestamp_seconds(bigint({timestamp_sql} - {EPOCH}))"
    if source_zone != "UTC":
        instant_sql = f"to_utc_timestamp({instant_sql}, {string_literal(source_zone) if source_zone else 'current_timezone()'})"
    seconds_sql = f"unix_seconds(from_utc_timestamp({instant_sql}, {string_literal(target_zone)}))"
    return f"({EPOCH} + cast({seconds_sql} AS interval second))"


def from_unix_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC ``timestamp_ntz``."""
    return F.expr(EPOCH) + seconds.cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("bigint")


def time_slot(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket containing the timestamp."""
    return F.floor((timestamp - F.expr(EPOCH)).cast("decimal(20,6)") / bucket_seconds)


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def format_period(timestamp: Column, unit: str = "month") -> Column:
    """Format a timestamp as a chronologically sortable partition value: ``2018``, ``2018-03`` or ``2018-03-04``."""
    return F.coalesce(
        F.substring(timestamp.cast("date").cast("string"), 1, _PERIOD_LENGTHS[unit]),
        F.lit(UNKNOWN_PERIOD),
    )
