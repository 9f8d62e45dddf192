"""Tests for parsing CSV columns, reading and writing files, and splitting large files. All malformed files are synthetic."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.errors import JobError, MissingColumnError, MissingInputError
from martwright.session import create_report_df
from martwright.sinks.csv_files import write_csv
from martwright.sources import csv_content, large_csv
from martwright.sources.csv_files import read_csv
from martwright.sources.deliveries import read_delivery_folder
from martwright.sources.large_csv import split_csv_files
from tests.comparison import assert_rows, connect, collect_rows
from tests.made_up import EDGE_CASE_STRINGS, csv_bytes, write_files

EDGE_CASE_CHARACTERS = 'ab ,"\n\r\\é#'


def split(spark, *contents: bytes, charset="UTF-8"):
    return csv_content.split_files(
        create_report_df(spark, list(enumerate(contents)), "id int, content binary"),
        charset,
    )


def random_texts(
    count: int, longest: int = 6, characters: str = EDGE_CASE_CHARACTERS
) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(characters, k=rng.randrange(longest))) for _ in range(count)
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.text(EDGE_CASE_CHARACTERS, max_size=6)] * 3), min_size=30)
)
def test_parses_stdlib_csv_output(spark, rows):
    files = [
        csv_bytes([("a", "b", "c"), *rows], quoting=quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ]
    expected = [[value or None for value in row] for row in rows]
    assert_rows(
        csv_content.records(split(spark, *files), ["a", "b", "c"]), expected * 2
    )


def test_resolves_columns_by_name_per_file(spark):
    files_df = split(
        spark,
        b"a,b\n1,2",
        b"B,x,A,a\r\n\r\n4,0,3,9\r\n",
        b"\xef\xbb\xbfa\n5\n",
        b"a,b\n",
        b"",
    )
    assert_rows(
        csv_content.records(files_df, ["a", "b"], ["id"]),
        [(0, "1", "2"), (1, "3", "4"), (2, "5", None)],
    )
    assert_rows(files_df.where("NOT has_records").select("id"), [(3,), (4,)])


def test_separates_malformed_records_from_valid_records(spark):
    files_df = split(spark, b'a,b\n1\n"x"y,2\n3,4\nx"y,5\n6,7,8\n9,10\n"open,11\n12,13')
    assert_rows(
        csv_content.records(files_df, ["a"], numbered=True), [(3, "3"), (6, "9")]
    )
    assert_rows(
        csv_content.malformed_records(files_df, []),
        [
            (1, "wrong_field_count", "1"),
            (2, "broken_quoting", '"x"y,2'),
            (4, "broken_quoting", 'x"y,5'),
            (5, "wrong_field_count", "6,7,8"),
            (7, "broken_quoting", '"open,11\n12,13'),
        ],
    )


def test_reads_multi_megabyte_field_without_truncation(spark):
    value = 'say "hi",\n' * 200_000
    assert_rows(
        csv_content.records(split(spark, csv_bytes([["a"], [value]])), ["a"]),
        [(value,)],
    )


def test_decodes_with_specified_charset(spark):
    content = b"a\ns\xc3\xa3o\ns\xe3o"
    assert_rows(
        csv_content.records(split(spark, content, charset="ISO-8859-1"), ["a"]),
        [("sÃ£o",), ("são",)],
    )
    assert_rows(
        csv_content.records(split(spark, content), ["a"]),
        [("são",), ("s\N{REPLACEMENT CHARACTER}o",)],
    )


def test_write_csv_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, *random_texts(3_000), "\ttab\t", "nul\0l"]
    rows = list(zip(texts, reversed(texts))) + [(None, None)]
    assert write_csv(
        create_report_df(spark, rows, "a string, b string"), str(tmp_path / "out"), 100
    ) == len(rows)

    assert_rows(
        read_csv(spark, str(tmp_path / "out")),
        [(a or None, b or None) for a, b in rows],
    )
    stdlib_records = []
    for file in (tmp_path / "out").glob("*.csv"):
        header, *records = csv.reader(
            io.StringIO(file.read_bytes().decode(), newline=""), strict=True
        )
        assert header == ["a", "b"] and len(records) <= 100
        stdlib_records += records
    assert_rows(stdlib_records, [(a or "", b or "") for a, b in rows])


def test_write_csv_overwrites_only_previous_output(spark, tmp_path):
    assert [
        write_csv(spark.range(count), str(tmp_path / "out")) for count in (3, 1)
    ] == [3, 1]
    assert_rows(read_csv(spark, str(tmp_path / "out")), [("0",)])
    write_files(tmp_path, {"notes.txt": "keep me"})
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(JobError, match="cannot be replaced"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_csv_selects_by_name_and_raises_on_missing_column_or_file(spark, tmp_path):
    folder = write_files(tmp_path, {"in.csv": "B,x,a\r\n2,0,NA\r\n"})
    assert collect_rows(
        read_csv(spark, folder, ["a", "b"], missing_markers=["NA"])
    ) == [(None, "2")]
    with pytest.raises(MissingColumnError, match="lacks the columns c"):
        read_csv(spark, folder, ["a", "c"])
    with pytest.raises(MissingInputError):
        read_csv(spark, f"{folder}/absent.csv")


def test_split_preserves_records_in_evenly_sized_parts(spark, tmp_path):
    rows = [(str(i), value) for i, value in enumerate(random_texts(2_000, longest=30))]
    source = write_files(
        tmp_path / "in", {"drop 1/big.csv": csv_bytes([("id", "two\nlines"), *rows])}
    )
    parts = (
        split_csv_files(spark, source, str(tmp_path / "out"), part_bytes=2_000)
        .orderBy("part")
        .collect()
    )

    assert parts[0].part_path == "drop 1/part-000001/big.csv"
    assert all(1_900 < part.size_bytes < 2_100 for part in parts[:-1])
    records = []
    for part in parts:
        content = (tmp_path / "out" / part.part_path).read_bytes().decode()
        header, *lines = csv.reader(io.StringIO(content, newline=""), strict=True)
        assert header == ["id", "two\nlines"]
        records += map(tuple, lines)
    assert records == rows


def create_files_df(spark, files: dict[str, bytes]):
    return create_report_df(
        spark, list(files.items()), "base_name string, content binary"
    )


def collect_numbered_lines(files_df) -> list[tuple]:
    lines_df = csv_content.split_files(files_df, "UTF-8").selectExpr(
        "*", "posexplode_outer(lines)"
    )
    return collect_rows(
        lines_df.selectExpr(
            "base_name", "header", "col", "lines_before + pos", "has_records"
        )
    )


def test_split_preserves_lines_even_with_malformed_quoting(
    spark, tmp_path, monkeypatch
):
    files = {
        f"{i}.csv": f"a,b\n{text}"
        for i, text in enumerate(random_texts(40, 120, 'aa,,""\n\n\r'))
    }
    files |= {
        "long field.csv": '\n\na,b\n1,"' + "x\n" * 50 + '"\n2,3',
        "header only.csv": "a,b" * 9,
        "none.csv": "",
    }
    files |= {
        "marked.csv": '\ufeff"a\n",b\n' + "\n" * 40 + "late\n" * 9 + "1,2",
        "broken.csv": 'a"b\n' + "1\n" * 20,
    }
    source = write_files(tmp_path / "in", files)
    target = str(tmp_path / "out")
    assert split_csv_files(spark, source, target, part_bytes=16).count() > 2 * len(
        files
    )

    expected_lines = collect_numbered_lines(
        create_files_df(spark, {name: text.encode() for name, text in files.items()})
    )
    split_lines = collect_numbered_lines(
        large_csv.read_parts(read_delivery_folder(spark, target))
    )
    assert_rows(
        [line[:3] for line in split_lines], [line[:3] for line in expected_lines]
    )
    monkeypatch.setattr(large_csv, "PART_BYTES", 16)
    assert_rows(
        collect_numbered_lines(
            large_csv.read_parts(read_delivery_folder(spark, source))
        ),
        expected_lines,
    )
    with pytest.raises(JobError, match="not empty"):
        split_csv_files(spark, source, target)


def test_byte_range_reads_match_whole_file_reads_on_generated_exports(
    spark, data_dir, tmp_path, monkeypatch
):
    blocks = connect(data_dir).sql(
        "SELECT list(content ORDER BY block_id) FROM large_file_blocks GROUP BY path"
    )
    files = {
        f"{i}.csv": b"".join(contents)
        for i, (contents,) in enumerate(blocks.fetchall())
    }
    monkeypatch.setattr(large_csv, "PART_BYTES", 3_000)
    parts_df = large_csv.read_parts(
        read_delivery_folder(spark, write_files(tmp_path, files))
    )
    assert_rows(
        collect_numbered_lines(parts_df),
        collect_numbered_lines(create_files_df(spark, files)),
    )
