"""Compare block-based CSV loading with a character-by-character reference parser. All malformed files are synthetic."""

import random
from collections.abc import Iterator
from itertools import pairwise

import pytest

from martwright.errors import UnreadableValueError
from martwright.plans.block_exports import load_exports, quarantine_table_name
from martwright.queries import files
from martwright.session import create_report_df
from martwright.sources import file_blocks, large_csv
from tests.comparison import assert_rows, connect

BLOCK_SCHEMA = "block_id long, path string, content binary"


def parse_lines(content: bytes) -> Iterator[list[str] | None]:
    """Yield the fields of each non-blank CSV record, or None if its quoting is malformed."""
    text = content.removeprefix(b"\xef\xbb\xbf").decode("latin-1")
    fields, state, is_malformed = [""], "start", False
    for char, next_char in pairwise([*text, None, None]):
        if state == "quoted" and char is not None:
            state = "closed" if char == '"' else "quoted"
            fields[-1] += char.strip('"')
        elif char in ("\n", None):
            if fields != [""] or state != "start":
                yield None if is_malformed or state == "quoted" else fields
            fields, state, is_malformed = [""], "start", False
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif (char, next_char) != ("\r", "\n"):
            is_malformed |= char == '"' or state == "closed"
            fields[-1] += char
            state = "plain"


def parse_expected_records(contents: dict[str, bytes], columns) -> tuple[list, list]:
    records, malformed = [], []
    for path, content in contents.items():
        header, *lines = list(parse_lines(content)) or [None]
        for record_number, fields in enumerate(lines, 1):
            if header and fields and len(fields) == len(header):
                values = dict(zip(map(str.lower, reversed(header)), reversed(fields)))
                records.append(
                    (
                        path,
                        record_number,
                        *(values.get(name) or None for name in columns),
                    )
                )
            else:
                malformed.append((path, record_number))
    return records, malformed


def test_generated_exports_match_reference_parser(spark, data_dir):
    blocks = connect(data_dir).sql(
        "SELECT path, list(content ORDER BY block_id) FROM large_file_blocks GROUP BY path"
    )
    loaded_df = files.review_exports_load(spark, data_dir)
    records, _ = parse_expected_records(
        {path: b"".join(parts) for path, parts in blocks.fetchall()},
        loaded_df.columns[2:],
    )
    assert len(records) > 1000
    assert_rows(loaded_df, records)


@pytest.mark.usefixtures("as_if_large")
def test_preserves_records_across_block_segment_and_part_boundaries(
    spark, warehouse, monkeypatch
):
    rng = random.Random(0)
    contents = {
        f"drop/{n}.csv": b"a,B\n" + bytes(rng.choices(b'aa\xe9,,""\n\n\r', k=4 * n))
        for n in range(40)
    }
    contents |= {
        "../marked": b'\xef\xbb\xbf\r\nb,a,A\r\n"' + b"1,2,3\n" * 40 + b'","",x',
        "": b"",
        "bad": b'a"\n1\n',
    }
    blocks = []
    for path, content in contents.items():
        offsets = sorted(
            [
                0,
                len(content),
                *rng.choices(range(len(content) + 1), k=len(content) // 6),
            ]
        )
        blocks += [(path, content[start:end]) for start, end in pairwise(offsets)]
    rows = [(700 * i - 9000, *block) for i, block in enumerate(blocks)]
    monkeypatch.setattr(file_blocks, "SEGMENT_BYTES", 12)
    monkeypatch.setattr(large_csv, "PART_BYTES", 16)

    count = load_exports(
        create_report_df(spark, rng.sample(rows, len(rows)), BLOCK_SCHEMA),
        warehouse,
        "loaded",
        ["a", "b"],
    )

    records, malformed = parse_expected_records(contents, "ab")
    assert count == len(records)
    assert_rows(warehouse.read("loaded"), records)
    assert_rows(
        warehouse.read(quarantine_table_name("loaded")).select("path", "record_number"),
        malformed,
    )


def test_empty_input_creates_empty_table_and_failed_strict_load_leaves_it_unchanged(
    spark, warehouse
):
    assert (
        load_exports(
            create_report_df(spark, [], BLOCK_SCHEMA), warehouse, "loaded", ["a"]
        )
        == 0
    )
    with pytest.raises(UnreadableValueError, match="Record 2 of x.csv"):
        load_exports(
            create_report_df(spark, [(1, "x.csv", b"a\n1\n2,3")], BLOCK_SCHEMA),
            warehouse,
            "loaded",
            ["a"],
            strict=True,
        )
    assert warehouse.read("loaded").isEmpty()
