"""Charset conversion and repair of mojibake (text decoded with the wrong charset)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"

# Matches Latin-1 text containing at least one non-ASCII character.
_HIGH_BYTES_ONLY = r"\A[\x00-\x7F]*+[\x80-\xFF][\x00-\xFF]*+\z"


def decode(content: Column, charset: str) -> Column:
    """Decode bytes to text. Never fails: every byte is valid ISO-8859-1, and invalid UTF-8 becomes U+FFFD."""
    if charset.upper() == UTF_8:
        return F.make_valid_utf8(content.cast("string"))
    return F.decode(content, charset)


def latin1_to_utf8(content: Column) -> Column:
    """Transcode ISO-8859-1 bytes to UTF-8 bytes."""
    return decode(content, LATIN_1).cast("binary")


def is_multibyte_utf8(content: Column) -> Column:
    """Check for valid UTF-8 with multibyte characters, which decoding as ISO-8859-1 would corrupt."""
    text = content.cast("string")
    return F.is_valid_utf8(text) & (F.length(text) < F.octet_length(text))


def _repair_once(state: Column, _step: Column) -> Column:
    text = state["text"]
    decoded = F.encode(text, LATIN_1).cast("string")
    is_repairable = F.when(text.rlike(_HIGH_BYTES_ONLY), F.is_valid_utf8(decoded))
    return F.when(
        is_repairable,
        F.struct(decoded.alias("text"), (state["repairs"] + 1).alias("repairs")),
    ).otherwise(state)


def repair_garbling(text: Column) -> Column:
    """Repair UTF-8 text that was decoded as ISO-8859-1 one or more times.

    Return a struct of the repaired ``text`` and the number of ``repairs``. Each repair at least halves the non-ASCII
    character count, so log2 of that count bounds the number of iterations.
    """
    extra_bytes = F.octet_length(text) - F.length(text)
    steps = F.array_repeat(
        F.lit(0), F.ceil(F.log2(F.greatest(extra_bytes, F.lit(1)))).cast("int")
    )
    return F.aggregate(
        steps, F.struct(text.alias("text"), F.lit(0).alias("repairs")), _repair_once
    )
