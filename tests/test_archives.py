import hashlib
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from martwright.sources import archives
from martwright.sources.archives import extract_archives, find_archives
from tests.comparison import assert_rows
from tests.made_up import write_files


def write_zip(path, members: dict[str, bytes]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)


def extract(spark, root, **options):
    return extract_archives(
        find_archives(spark, str(root / "in")),
        str(root / "in"),
        str(root / "out"),
        **options,
    )


def read_files(folder) -> dict[str, bytes]:
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob("*")
        if file.is_file()
    }


def test_extracts_each_archive_to_own_folder_and_overwrites_existing_files(
    spark, tmp_path
):
    members = {
        "Relatório final.CSV": bytes(range(256)) * 9_000,
        "empty": b"",
        "inner/x.gz": b"not compressed",
    }
    write_zip(tmp_path / "in/drop é%1.zip", {**members, "inner/": b""})
    write_zip(tmp_path / "in/2020/none.zip", {})
    write_files(
        tmp_path,
        {"in/notes.txt": "no archive", "out/drop é%1/empty": "from an earlier run"},
    )

    report_df = extract(spark, tmp_path, part_bytes=1)

    assert read_files(tmp_path / "out") == {
        f"drop é%1/{name}": content for name, content in members.items()
    }
    expected = [
        ("drop é%1", name, len(raw), hashlib.sha256(raw).hexdigest())
        for name, raw in members.items()
    ]
    assert_rows(report_df, expected)


def test_prevents_path_traversal_via_member_names(spark, tmp_path):
    # Synthetic malicious archive (Zip Slip).
    write_zip(tmp_path / "in/a.zip", {"../../up": b"1", f"{tmp_path}/absolute": b"2"})
    extract(spark, tmp_path)
    assert sorted(read_files(tmp_path / "out/a").values()) == [b"1", b"2"]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["in", "out"]


def test_truncated_archive_is_named_in_error_and_nothing_is_extracted(spark, tmp_path):
    write_zip(tmp_path / "in/good.zip", {"a.csv": b"1"})
    # Simulate an interrupted download.
    write_files(tmp_path, {"in/bad.zip": (tmp_path / "in/good.zip").read_bytes()[:40]})
    with pytest.raises(PythonException, match="bad.zip is cut off"):
        extract(spark, tmp_path)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_extracts_part_and_verifies_crc_without_central_directory(tmp_path, method):
    with zipfile.ZipFile(tmp_path / "a.zip", "w", method) as archive:
        archive.writestr("first", b"1")
        with archive.open("second", "w", force_zip64=True) as member:
            member.write(b"22")
    content = (tmp_path / "a.zip").read_bytes()
    (entries,) = archives._split_into_parts(
        archives._list_members(pa.BufferReader(content), "a.zip"), 10**9
    )
    without_directory = pa.BufferReader(content[: content.index(b"PK\x01\x02")])
    assert [
        archives._open_member(without_directory, entry).read() for entry in entries
    ] == [b"1", b"22"]
    with pytest.raises(zipfile.BadZipFile, match="CRC"):
        archives._open_member(without_directory, {**entries[0], "CRC": 0}).read()


@pytest.mark.parametrize(
    ("field", "value", "reason"),
    [("header_offset", 0, "overlap"), ("flag_bits", 1, "encrypted")],
)
def test_rejects_overlapping_and_encrypted_members(tmp_path, field, value, reason):
    # Tamper with the central directory entry to simulate each case.
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("first", b"1")
        archive.writestr("second", b"1")
        setattr(archive.getinfo("second"), field, value)
    with pytest.raises(zipfile.BadZipFile, match=reason):
        archives._list_members(
            pa.BufferReader((tmp_path / "a.zip").read_bytes()), "a.zip"
        )
