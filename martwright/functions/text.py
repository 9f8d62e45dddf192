"""Missing-value handling, category mapping and text normalization."""

import unicodedata
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.names import string_literal

# Missing-value markers that spreadsheet and statistics tools write to CSV.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(text: Column, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """Replace empty strings and exact matches of ``markers`` with null."""
    missing_values = F.expr(f"array({', '.join(map(string_literal, ['', *markers]))})")
    return F.when(~F.array_contains(missing_values, text), text)


def in_domain(value: Column, domain: Iterable) -> Column:
    """Return the value if it is in ``domain``, otherwise null."""
    return F.when(value.isin(*domain), value)


def relabel(value: Column, labels: Mapping) -> Column:
    """Map a category to its label, returning null for unmapped values."""
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in labels.items() for part in entry)),
        value,
    )


def extract_words(text: Column) -> Column:
    """Tokenize text into lowercase words made of consecutive letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def _remove_diacritics(text: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char) != "Mn"
    )


def _strip_accents(texts: pd.Series) -> pd.Series:
    return texts.map(_remove_diacritics, na_action="ignore")


def spelling_key(text: Column) -> Column:
    """Build a matching key by normalizing case, accents and spacing.

    Spark has no Unicode decomposition, so that step uses a pandas UDF. Apply this to distinct values, not every row.
    """
    normalized = F.lower(F.pandas_udf(_strip_accents, "string")(text))
    return F.trim(F.regexp_replace(normalized, " +", " "))
