"""Detect license statements with prioritized signatures, using only built-in functions and no shuffle.

Each text is tokenized once. A keyword prefilter selects the signatures to evaluate, which for most texts is none. A
match contained in another is suppressed, so "Lesser General Public License" is not also reported as the GPL. Any
remaining match that overlaps another of higher priority is suppressed too, so detections never overlap.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.license_signatures import SIGNATURES, Signature
from martwright.llm.words import ascii_lower
from martwright.operators.sizing import with_columns_once

# Lowercase ASCII letters, digits and all non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_SCHEMA = "array<struct<priority: int, label: string, keywords: array<string>, pattern: string, confidence: double>>"
_START_MARK = "<"


def _build_rules_literal(signatures: Sequence[Signature]) -> Column:
    rules = [
        {
            **signature._asdict(),
            "priority": priority,
            "pattern": f"(?<![^ ])(?:{signature.pattern})(?![^ ])",
        }
        for priority, signature in enumerate(signatures)
    ]
    return F.from_json(F.lit(json.dumps(rules)), _RULES_SCHEMA)


def _find_rule_matches(rule: Column, normalized_text: Column) -> Column:
    """Return all matches of a rule. Marking the first word of each match yields all start offsets in one pass."""
    marked_words = F.split(
        F.regexp_replace(normalized_text, rule["pattern"], F.lit(f"{_START_MARK}$0")),
        " ",
    )
    starts = F.array_compact(
        F.transform(
            marked_words,
            lambda word, index: F.when(word.startswith(_START_MARK), index),
        )
    )
    return F.zip_with(
        starts,
        F.regexp_extract_all(normalized_text, rule["pattern"], 0),
        lambda start, phrase: F.struct(
            start.alias("start"),
            (-start - F.size(F.split(phrase, " "))).alias("negated_end"),
            *(rule[name].alias(name) for name in ("priority", "label", "confidence")),
        ),
    )


def _running_minimum(values: Column) -> Column:
    """Compute prefix minimums in O(n log n) by doubling the stride each pass. Appending to an array would be O(n^2)."""
    passes = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(
        F.transform(passes, lambda exponent: F.pow(F.lit(2), exponent).cast("int")),
        values,
        lambda acc, stride: F.transform(
            acc, lambda value, index: F.least(value, F.get(acc, index - stride))
        ),
    )


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < -match["negated_end"]) & (
        match["start"] < -other["negated_end"]
    )
    return overlaps & (other["priority"] < match["priority"])


def _is_suppressed(match: Column, index: Column) -> Column:
    """Check whether an outermost match of higher priority overlaps ``match``.

    Outermost matches have distinct start offsets, so only those within ``longest`` entries of ``index`` can overlap.
    """
    neighbors = F.slice(
        "outermost",
        F.greatest(index - F.col("longest"), F.lit(0)) + 1,
        2 * F.col("longest"),
    )
    return F.exists(neighbors, lambda other: _suppresses(other, match))


def _to_detection(match: Column) -> Column:
    field_names = ("label", "priority", "confidence", "start")
    return F.struct(
        *(match[name].alias(name) for name in field_names),
        (-match["negated_end"]).alias("end"),
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``matches``, the unsuppressed ``detections`` and a ``score`` for each row.

    Both arrays are in text order. Each entry has a ``label``, ``priority`` (the signature's index, 0 is highest),
    ``confidence`` and word offsets ``start`` (inclusive) and ``end`` (exclusive). Among matches with the same span, the
    highest priority wins. The score is the maximum detection confidence, or 0 if there are no detections.

    Null text is treated as empty. Texts are scanned in full, every row is returned, and columns other than ``doc_id``
    and ``text`` are ignored.
    """
    keywords = sorted(
        {keyword for signature in signatures for keyword in signature.keywords}
    )
    words = F.regexp_extract_all(
        ascii_lower(F.coalesce("text", F.lit(""))), F.lit(_WORD), 0
    )
    candidate_rules = F.filter(
        _build_rules_literal(signatures),
        lambda rule: F.arrays_overlap(rule["keywords"], F.col("keywords")),
    )
    matches = F.flatten(
        F.transform(
            candidate_rules, lambda rule: _find_rule_matches(rule, F.col("joined"))
        )
    )
    column_exprs = {
        "words": words,
        "keywords": F.array_intersect(
            "words", F.from_json(F.lit(json.dumps(keywords)), "array<string>")
        ),
        "joined": F.when(F.size("keywords") > 0, F.array_join("words", " ")),
        # Sort by start, then longest first, then highest priority first, so a match follows any match that contains it.
        "matches": F.when(F.size("keywords") > 0, F.sort_array(matches)).otherwise(
            F.array()
        ),
        "reached": _running_minimum(F.col("matches.negated_end")),
        "outermost": F.filter(
            "matches",
            lambda match, index: match["negated_end"]
            < F.zeroifnull(F.get("reached", index - 1)),
        ),
        "longest": F.array_max(
            F.transform(
                "outermost", lambda match: -match["negated_end"] - match["start"]
            )
        ),
        "detections": F.filter(
            "outermost", lambda match, index: ~_is_suppressed(match, index)
        ),
    }
    df = docs.select("doc_id", "text")
    for name, expr in column_exprs.items():
        df = with_columns_once(df, **{name: expr})
    return df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.transform("matches", _to_detection).alias("matches"),
        F.transform("detections", _to_detection).alias("detections"),
        F.zeroifnull(F.array_max("detections.confidence")).alias("score"),
    )
