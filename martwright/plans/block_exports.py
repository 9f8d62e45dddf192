"""Load CSV exports of any size from byte blocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright import scratch
from martwright.functions.encoding import LATIN_1
from martwright.sinks.quarantine import raise_if_malformed, set_aside
from martwright.sinks.warehouse import Warehouse
from martwright.sources import csv_content, file_blocks


def quarantine_table_name(table: str) -> str:
    return f"{table}_malformed"


def load_exports(
    blocks: DataFrame,
    warehouse: Warehouse,
    table: str,
    columns: Sequence[str],
    charset: str = LATIN_1,
    strict: bool = False,
) -> int:
    """Overwrite a table with the records of all files in the given ``file_blocks`` and return the row count.

    Each row has its file's ``path``, its ``record_number`` in that file, and ``columns`` as strings, matched by name.
    Malformed records overwrite the quarantine table or, with ``strict``, fail the job before anything is written.
    """
    with scratch.job(warehouse.spark) as scratch_space:
        parts = file_blocks.read_csv_parts(blocks, scratch_space).drop("relative_path")
        files = scratch_space.save(csv_content.split_files(parts, charset))
        malformed = csv_content.malformed_records(files, ["path"])
        quarantine = warehouse.table(quarantine_table_name(table))
        if strict:
            raise_if_malformed(malformed)
        set_aside(malformed, quarantine.replace, quarantine.name)
        return warehouse.table(table).replace(
            csv_content.records(files, columns, ["path"], numbered=True)
        )
