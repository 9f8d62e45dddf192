"""Tests for license detection. The license statements are synthetic and do not apply to this library."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import queries
from martwright.llm.license_scan import scan_licenses
from martwright.llm.license_signatures import SIGNATURES
from tests.comparison import assert_rows, connect, collect_rows
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    physical_plan,
    generate_text,
    uses_python_workers,
    table,
)

LICENSE_CASES = {
    "Released under the MIT\n  License.": ["mit"],
    "They submit licenses, and admit licensee": [],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License or the General Public License": ["agpl", "gpl"],
    "Licensed under the Apache License, Version 2.0. All rights reserved.": [
        "apache-2.0",
        "all-rights-reserved",
    ],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/ or CC BY-NC 4.0": [
        "cc-by-nc-sa",
        "cc-by-nc-4.0",
    ],
    "GNU GPL v3 or later": ["gpl-3.0-or-later"],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "émit license, mit licenseé, mit\u00a0license": [],
}


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_license_matches(text: str | None) -> list[tuple]:
    """Match every signature without the keyword prefilter and resolve overlaps by pairwise comparison."""
    normalized = " ".join(tokenize(text))
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
            priority,
        )
        for priority, signature in enumerate(SIGNATURES)
        for match in re.finditer(
            f"(?<![^ ])(?:{signature.pattern})(?![^ ])", normalized
        )
    )

    def contains(other, match):
        return (
            other[0] <= match[0]
            and match[1] <= other[1]
            and (other[:2] != match[:2] or other[2] < match[2])
        )

    def overlaps_with_higher_priority(other, match):
        return other[0] < match[1] and match[0] < other[1] and other[2] < match[2]

    outermost = [
        match
        for match in matches
        if not any(contains(other, match) for other in matches)
    ]
    return [
        match
        for match in outermost
        if not any(overlaps_with_higher_priority(other, match) for other in outermost)
    ]


def test_specific_matches_suppress_nested_generic_matches(spark):
    scanned_df = scan_licenses(create_documents_df(spark, LICENSE_CASES))
    assert_rows(
        scanned_df.select("doc_id", "detections.label"),
        enumerate(LICENSE_CASES.values()),
    )
    assert not uses_python_workers(scanned_df) and "Exchange" not in physical_plan(
        scanned_df
    )


def test_detections_match_brute_force_on_random_phrases(spark):
    rng = random.Random(0)
    phrases = "GNU,lesser,general public license,GPL,v3,2.0,or later,MIT,license,licensed under the,apache,CC,by,nc,sa"
    texts = [" ".join(rng.choices(phrases.split(","), k=60)) for _ in range(100)]
    for doc_id, detections in collect_rows(
        scan_licenses(create_documents_df(spark, texts)).select("doc_id", "detections")
    ):
        assert [
            (match["start"], match["end"], match["priority"]) for match in detections
        ] == brute_force_license_matches(texts[doc_id])


def test_every_signature_match_contains_a_signature_keyword():
    @settings(deadline=None, max_examples=20, derandomize=True)
    @given(data=st.data())
    def assert_match_contains_keyword(signature, data):
        assert set(signature.keywords) & set(
            data.draw(st.from_regex(signature.pattern, fullmatch=True)).split(" ")
        )

    for signature in SIGNATURES:
        assert_match_contains_keyword(signature)


def test_scans_edge_case_and_long_texts_without_truncation(spark):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, f"{generate_text(0, 200_000)} MIT_license"),
        (3, "mit license, " * 20_000),
    ]
    scanned_df = scan_licenses(
        table(spark, rows, "doc_id long, text string", clashing="words matches score")
    )
    assert_rows(
        scanned_df.selectExpr(
            "doc_id",
            "n_words",
            "size(detections)",
            "array_max(detections.start)",
            "score",
        ),
        [(doc_id, 0, 0, None, 0.0) for doc_id in (None, 1, 1)]
        + [(2, 200_002, 1, 200_000, 0.6), (3, 40_000, 20_000, 39_998, 0.6)],
    )


def test_counts_all_base_phrases_in_generated_documents(spark, data_dir):
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    expected = []
    for doc_id, text in (
        connect(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        words = tokenize(text)
        matches = {}
        for name, phrase in phrases.items():
            matches |= {
                start: name
                for start in range(len(words))
                if words[start : start + len(phrase)] == phrase
            }
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(matches, default=None),
                max(matches, default=None),
                labels,
            )
        )
    actual = collect_rows(queries.license_labels(spark, data_dir))
    assert_rows([row[:6] for row in actual], expected)
    assert {"mit", "apache,apache-2.0", "gpl,gpl-3.0", "cc-by-nc-4.0"} <= {
        row[6] for row in actual
    }


def test_priority_resolves_overlaps_across_intervening_lower_priority_match(spark):
    phrases = ["a b c", "c d e", "b c d", "x y z", "v w x", "w x y"]
    signatures = [
        SIGNATURES[0]._replace(label=phrase, keywords=(phrase[0],), pattern=phrase)
        for phrase in phrases
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, ["a b c d e", "v w x y z", "c d e a b c"]),
        signatures,
    )
    assert_rows(
        scanned_df.select("doc_id", "detections.label"),
        [(0, ["a b c"]), (1, ["x y z"]), (2, ["c d e", "a b c"])],
    )
