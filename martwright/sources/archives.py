"""Distributed extraction of ZIP archives on shared storage.

ZIP members are compressed independently, so an archive can be split across tasks. The first stage reads only each
archive's central directory and groups its members into parts. The parts are then distributed to executors, which
stream the members to files. Each part includes its own directory entries, so the directory is read only once.
"""

import hashlib
import io
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from zipfile import BadZipFile, ZipExtFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martwright import scratch
from martwright.operators.sizing import MEGABYTE
from martwright.sinks.files import FileStore
from martwright.sources.listing import list_files

# ``ZipInfo`` fields needed, besides the filename, to locate, extract and verify a member.
_ZIP_ENTRY_FIELDS = (
    "header_offset",
    "compress_type",
    "compress_size",
    "file_size",
    "CRC",
)
_MEMBER_TYPE = pa.struct(
    {"filename": pa.string(), **dict.fromkeys(_ZIP_ENTRY_FIELDS, pa.int64())}
)
_PARTS_SCHEMA = pa.schema(
    {"archive": pa.string(), "folder": pa.string(), "members": pa.list_(_MEMBER_TYPE)}
)
# ZIP local file header: starts with the signature and ends with the filename and extra field lengths.
_LOCAL_HEADER = "<4s22xHH"
_LOCAL_SIGNATURE = b"PK\x03\x04"
_ENCRYPTED_FLAG = 1
_EXTRACTED_SCHEMA = "folder string, base_name string, size_bytes bigint, sha256 string"
# Creating a file costs about as much as copying this many bytes. Counting it caps the number of tiny members per part.
_FILE_CREATION_COST_BYTES = 64 * 1024
_EMPTY_ARCHIVE_BYTES = 22


def find_archives(spark: SparkSession, source: str) -> DataFrame:
    """List each ``.zip`` file under ``source`` as ``archive``, with an output ``folder`` named after it."""
    paths_df = list_files(spark, source, "*.zip").select(
        F.col("relative_path").alias("archive")
    )
    return paths_df.withColumn("folder", F.regexp_replace("archive", r"\.zip\z", ""))


def _list_members(file: pa.NativeFile, name: str) -> list[ZipInfo]:
    """List the files in an archive, keeping the last entry for each filename."""
    # For an empty archive, ``ZipFile`` would seek before the start of the file, which Arrow files reject.
    if file.size() == _EMPTY_ARCHIVE_BYTES:
        return []
    try:
        with ZipFile(file) as archive:
            members_by_name = {
                member.filename: member
                for member in archive.infolist()
                if not member.is_dir()
            }
    except (BadZipFile, pa.ArrowInvalid) as error:
        raise BadZipFile(f"{name} is cut off or is no ZIP archive.") from error
    members = sorted(members_by_name.values(), key=lambda member: member.header_offset)
    if any(member.flag_bits & _ENCRYPTED_FLAG for member in members):
        raise BadZipFile(f"{name} is encrypted.")
    if any(
        prev.header_offset + prev.compress_size >= curr.header_offset
        for prev, curr in pairwise(members)
    ):
        raise BadZipFile(
            f"{name} has members that overlap, as archives made to fill a disk do."
        )
    return members


def _split_into_parts(
    members: Iterable[ZipInfo], part_bytes: int
) -> Iterator[list[dict]]:
    part, cost_bytes = [], 0
    for member in members:
        part.append(
            {name: getattr(member, name) for name in ("filename", *_ZIP_ENTRY_FIELDS)}
        )
        cost_bytes += member.file_size + _FILE_CREATION_COST_BYTES
        if cost_bytes >= part_bytes:
            yield part
            part, cost_bytes = [], 0
    if part:
        yield part


def _list_parts(
    batches: Iterable[pa.RecordBatch], source: FileStore, part_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with source.open(row["archive"]) as file:
                for members in _split_into_parts(
                    _list_members(file, row["archive"]), part_bytes
                ):
                    yield pa.RecordBatch.from_pylist(
                        [{**row, "members": members}], _PARTS_SCHEMA
                    )


def _open_member(archive: pa.NativeFile, entry: dict) -> ZipExtFile:
    member = ZipInfo(entry["filename"])
    for name in _ZIP_ENTRY_FIELDS:
        setattr(member, name, entry[name])
    archive.seek(member.header_offset)
    signature, name_bytes, extra_bytes = struct.unpack(
        _LOCAL_HEADER, archive.read(struct.calcsize(_LOCAL_HEADER))
    )
    if signature != _LOCAL_SIGNATURE:
        raise BadZipFile(
            f"{member.filename} is not where its archive's directory says."
        )
    archive.seek(name_bytes + extra_bytes, io.SEEK_CUR)
    return ZipExtFile(archive, "r", member)


def _extract_member(
    archive: pa.NativeFile, entry: dict, folder: str, target: FileStore
) -> dict:
    name = entry["filename"]
    size = 0
    digest = hashlib.sha256()
    with _open_member(archive, entry) as member, target.create(
        f"{folder}/{name}"
    ) as file:
        while chunk := member.read(MEGABYTE):
            size += file.write(chunk)
            digest.update(chunk)
    return {
        "folder": folder,
        "base_name": name,
        "size_bytes": size,
        "sha256": digest.hexdigest(),
    }


def _extract_parts(
    batches: Iterable[pa.RecordBatch], source: FileStore, target: FileStore
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            with source.open(part["archive"]) as archive:
                extracted_files = [
                    _extract_member(archive, entry, part["folder"], target)
                    for entry in part["members"]
                ]
            yield pa.RecordBatch.from_pylist(extracted_files)


def extract_archives(
    archives_df: DataFrame, source: str, target: str, part_bytes: int = 256 * MEGABYTE
) -> DataFrame:
    """Extract each ``archive`` under ``source`` into its ``folder`` under ``target``, byte for byte.

    Files from an earlier run are overwritten. An archive that cannot be opened fails the job before any file is
    written. Returns the ``folder``, ``base_name``, ``size_bytes`` and ``sha256`` of each extracted file.
    """
    spark = archives_df.sparkSession
    source_store = FileStore.at(spark, source)
    target_store = FileStore.at(spark, target)
    return scratch.save(
        archives_df.select("archive", "folder")
        .mapInArrow(
            partial(_list_parts, source=source_store, part_bytes=part_bytes),
            from_arrow_schema(_PARTS_SCHEMA),
        )
        .repartition(
            spark.sparkContext.defaultParallelism,
            "archive",
            F.col("members")[0]["filename"],
        )
        .mapInArrow(
            partial(_extract_parts, source=source_store, target=target_store),
            _EXTRACTED_SCHEMA,
        )
    )
