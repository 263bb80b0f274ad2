"""Parse CSV file contents stored in a string column, with one record per line.

``from_csv`` requires a single schema for all rows, but here each file has its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

_FIRST_LINE = r"\A\x{FEFF}?+([^\n]*?)(?:\r?\n|\z)"
_QUOTED = r'"((?:[^"]++|"")*+)"?'
_CELL_AFTER_COMMA = rf",((?:{_QUOTED})?[^,]*+)"


def header_line(body: Column) -> Column:
    """Return the first line without its line ending or byte-order mark."""
    return regexp_extract(body, _FIRST_LINE, 1)


def record_lines(body: Column) -> Column:
    """Return the non-empty lines after the header, without their LF or CRLF endings."""
    first_newline = instr(body, "\n")
    records = when(first_newline > 0, substr(body, first_newline + 1))
    return array_remove(split(replace(records, lit("\r\n"), lit("\n")), "\n"), "")


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, preserving their quotes."""
    regex_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA), 1)
    return when(line.contains('"'), regex_cells).otherwise(split(line, ","))


def unquote(cell: Column) -> Column:
    """Unquote and unescape a cell. An unterminated quote extends to the end of the cell."""
    content = regexp_replace(cell, rf"\A{_QUOTED}", "$1")
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )
