"""Parse CSV files stored in a binary column, each with its own header.

Spark's CSV reader cannot read from a column and assumes all files share a header. Here, ``split_files`` first splits
each file into its header and chunks of record lines. Only that pass holds a whole file (or a part of a large file) in
memory; any task can then parse the chunks into fields. Only built-in expressions are used.

The format is RFC 4180 with LF or CRLF line endings. Blank lines are skipped and empty fields become null. A record is
malformed if its quoting is invalid or its field count differs from the header's. An unclosed quote turns the rest of
the file into one malformed record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.encoding import decode
from martwright.functions.names import identifier, string_literal
from martwright.operators.sizing import with_columns_once

PIECE_LINES = 2_000

# All quantifiers are possessive, so matching never backtracks or overflows the stack on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_ANY_FIELD = rf"(?:{_QUOTED}?+)?+(?:[^,\r\n]++|\r(?!\n))*+"
_SOUND_FIELD = rf'(?:{_QUOTED}|[^,"]*+)'
_LINE_END = r"(?:\r?\n|\z)"
_LINE = rf'(?!{_LINE_END})([^"\r\n]++(?={_LINE_END})|{_ANY_FIELD}(?:,{_ANY_FIELD})*+){_LINE_END}'
_SOUND_LINE = rf"\A{_SOUND_FIELD}(?:,{_SOUND_FIELD})*+\z"
_FIELD_TEXT = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'
_WITHOUT_BYTE_ORDER_MARK = (
    "if(startswith(content, X'EFBBBF'), substr(content, 4), content)"
)

# The fields of ``line`` without enclosing quotes, and the field count. Both are null if the quoting is invalid.
_FIELDS = f"""
    CASE WHEN NOT contains(line, '"') THEN split(line, ',')
         WHEN line RLIKE r'{_SOUND_LINE}' THEN regexp_extract_all(line || ',', r'{_FIELD_TEXT}') END
"""
_FIELD_COUNT = f"""
    if(contains(line, '"'), array_size({_FIELDS}), octet_length(line) - octet_length(replace(line, ',')) + 1)
"""
_IS_RECORD = f"coalesce({_FIELD_COUNT} = array_size(header), false)"


def _unescape_field(field: str) -> str:
    """Return a SQL expression that unescapes doubled quotes and converts an empty field to null."""
    return f"""replace(nullif({field}, ''), '""', '"')"""


def split_files(
    files: DataFrame, charset: str, known_columns: Column | None = None
) -> DataFrame:
    """Split each file into one row per chunk, replacing ``content`` and adding ``header`` and ``has_records``.

    A chunk holds a bounded number of record ``lines``, starting at line offset ``lines_before``. Header names are
    uppercased, and unnamed columns are named by position, e.g. ``COLUMN_3``. The header is null if its quoting is
    invalid, and empty if the file has no lines. If ``known_columns`` is given and the first line contains none of
    them, the file is treated as headerless and all its lines are malformed.

    Parts from ``large_csv.read_parts`` already include ``lines_before`` and the file-level ``has_records``.
    """
    if "lines_before" not in files.columns:
        files = files.selectExpr("*", "0L AS lines_before", "false AS has_records")
    names = f"transform({_FIELDS}, (name, index) -> coalesce(upper({_unescape_field('name')}), concat('COLUMN_', index + 1)))"
    lines_df = (
        files.withColumn("content", decode(F.expr(_WITHOUT_BYTE_ORDER_MARK), charset))
        .transform(with_columns_once, _lines=f"regexp_extract_all(content, r'{_LINE}')")
        .selectExpr("* EXCEPT (content)", "get(_lines, 0) AS line")
        .transform(with_columns_once, header=f"if(line IS NULL, array(), {names})")
    )
    if known_columns is not None:
        is_headerless = ~F.arrays_overlap("header", known_columns)
        lines_df = lines_df.withColumn(
            "header", F.when(is_headerless, F.array()).otherwise(F.col("header"))
        )
    data_start = "if(array_size(header) = 0, 1, 2)"
    has_records = f"has_records OR exists(slice(_lines, {data_start}, array_size(_lines)), line -> {_IS_RECORD})"
    chunk_offsets = (
        f"sequence(0, greatest(array_size(_lines) - {data_start}, 0), {PIECE_LINES})"
    )
    chunk = f"struct(bigint(lines_before + start), slice(_lines, start + {data_start}, {PIECE_LINES}))"
    return lines_df.selectExpr(
        "* EXCEPT (line, has_records)", f"{has_records} AS has_records"
    ).selectExpr(
        "* EXCEPT (_lines, lines_before)",
        f"inline(transform({chunk_offsets}, start -> {chunk})) AS (lines_before, lines)",
    )


def first_chunk_per_file(chunks_df: DataFrame) -> DataFrame:
    """Return one row per file by keeping only its first chunk."""
    return chunks_df.where("lines_before = 0")


def record_count() -> Column:
    """Count the well-formed records in a chunk."""
    return F.expr(f"array_size(filter(lines, line -> {_IS_RECORD}))")


def _explode_lines(chunks_df: DataFrame, *chunk_exprs: str) -> DataFrame:
    """Return one row per ``line``, with ``record_number``, the header ``_width`` and the per-chunk ``chunk_exprs``."""
    return (
        chunks_df.selectExpr(
            *chunk_exprs, "array_size(header) AS _width", "lines_before", "lines"
        )
        .selectExpr("* EXCEPT (lines)", "posexplode(lines) AS (_index, line)")
        .selectExpr("*", "lines_before + _index + 1 AS record_number")
    )


def _parse_well_formed_lines(chunks_df: DataFrame, *chunk_exprs: str) -> DataFrame:
    lines_df = _explode_lines(chunks_df, *chunk_exprs)
    return with_columns_once(lines_df, _fields=_FIELDS).where(
        "array_size(_fields) = _width"
    )


def records(
    chunks_df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    numbered: bool = False,
) -> DataFrame:
    """Parse well-formed records, returning the file-level ``keep`` columns followed by ``columns`` as strings.

    Columns are matched case-insensitively against each file's header and are null if missing. ``numbered`` adds
    ``record_number``, the record's position in its file.
    """
    name_literals = ", ".join(map(string_literal, columns))
    positions = f"transform(array({name_literals}), name -> int(array_position(header, upper(name))) - 1) AS _places"
    fields = (f"get(_fields, _places[{index}])" for index in range(len(columns)))
    values = [
        f"{_unescape_field(field)} AS {identifier(name)}"
        for field, name in zip(fields, columns)
    ]
    return _parse_well_formed_lines(chunks_df, *keep, positions).selectExpr(
        *keep, *(["record_number"] if numbered else []), *values
    )


def malformed_records(chunks_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return malformed lines with the file-level ``keep`` columns, ``record_number``, ``reason`` and ``raw_record``."""
    malformed_df = _explode_lines(chunks_df, *keep).where(
        f"({_FIELD_COUNT} = _width) IS NOT TRUE"
    )
    return malformed_df.selectExpr(
        *keep,
        "record_number",
        f"""CASE WHEN _width = 0 THEN 'no_header' WHEN {_FIELD_COUNT} IS NULL THEN 'broken_quoting'
                 ELSE 'wrong_field_count' END AS reason""",
        "line AS raw_record",
    )


def parse_record_cells(chunks_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse each well-formed record into ``cells``: its non-null values, paired with and sorted by ``column_name``.

    This representation needs no column list and is identical for records that differ only in column order or quoting.
    """
    positions = """
        transform(sort_array(array_distinct(header)),
                  name -> named_struct('name', name, 'index', int(array_position(header, name)) - 1)) AS _places
    """
    cell = f"named_struct('column_name', place.name, 'value', {_unescape_field('get(_fields, place.index)')})"
    cells = f"filter(transform(_places, place -> {cell}), cell -> cell.value IS NOT NULL) AS cells"
    return _parse_well_formed_lines(chunks_df, *keep, positions).selectExpr(
        *keep, cells
    )
