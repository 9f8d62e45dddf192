"""Strict numeric parsing. Unlike Spark's casts, these functions reject padding, exponents and values like ``NaN``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.names import identifier

PLAIN_NUMBER = r"\A-?[0-9]{1,18}(?:\.[0-9]+)?\z"
ZIP_PREFIX = r"\A[0-9]{1,9}\z"


def plain_double(text: Column) -> Column:
    """Parse 1 to 18 digits, with an optional minus sign and fraction, as a double; return null for other text."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def plain_float(text: Column) -> Column:
    """Parse the same format as ``plain_double`` into a 32-bit float."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("float"))


def zip_prefix_sql(col_name: str) -> str:
    return f"if({identifier(col_name)} RLIKE r'{ZIP_PREFIX}', try_cast({identifier(col_name)} AS int), NULL)"


def parse_zip_prefix(col_name: str) -> Column:
    """Parse 1 to 9 digits as an integer zip prefix, so ``04120`` matches ``4120``; return null for other text."""
    return F.expr(zip_prefix_sql(col_name))


def floor_to_multiple(text: Column, width: int) -> Column:
    """Round a numeric string down to a multiple of ``width``, using integer arithmetic to avoid precision loss."""
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    floor = integer_part - text.rlike(r"\A-[0-9]+\.0*[1-9]").cast("int")
    return F.when(text.rlike(PLAIN_NUMBER), floor - F.pmod(floor, F.lit(width)))
