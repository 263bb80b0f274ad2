"""Parse string cells into typed values. All parsers return null for unparseable input."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    regexp_replace,
    substring_index,
    trim,
    when,
)

# Strings treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")

# Spark's casts also accept text such as "5d", "inf" and "2024-3", so validate the format first.
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_MONTH_FIRST_DATE = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
_FALSE = r"\A(?i:0|false)\z"
_TRUE = r"\A(?i:1|true)\z"

# Regex for each date format field.
_DATE_FIELDS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "dd": "(?<day>[0-9]{2})",
    "d": "(?<day>[0-9]{1,2})",
}


def present(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is in ``MISSING_TOKENS``."""
    return when(~cell.isin(*MISSING_TOKENS), cell)


def parse_number(cell: Column) -> Column:
    """Parse an ASCII number with optional sign, decimal point and exponent as a finite double."""
    text = trim(cell)
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_count(cell: Column) -> Column:
    """Parse a number as a bigint, truncating toward zero. Return null on overflow."""
    text = trim(cell)
    number = text.try_cast("double")
    # Cast the integer part directly, since going through a double loses precision on large counts.
    has_no_exponent = ~(text.contains("e") | text.contains("E"))
    integer_part = when(
        has_no_exponent, substring_index(text, ".", 1).try_cast("bigint")
    )
    truncated = when(F.abs(number) < 2.0**63, number.try_cast("bigint"))
    return when(text.rlike(_NUMBER), coalesce(integer_part, truncated))


def parse_flag(cell: Column) -> Column:
    """Parse case-insensitive true/false as 1/0, or truncate a number to an int if it fits."""
    text = trim(cell)
    return (
        when(text.rlike(_FALSE), 0)
        .when(text.rlike(_TRUE), 1)
        .when(text.rlike(_NUMBER), text.try_cast("double").try_cast("int"))
    )


def parse_timestamp(cell: Column) -> Column:
    """Parse a valid yyyy-MM-dd (with optional time) or MM/dd/yyyy date as ``timestamp_ntz``."""
    text = trim(cell)
    reordered = concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    iso_text = when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_MONTH_FIRST_DATE), reordered
    )
    return iso_text.try_cast("timestamp_ntz")


def parse_date_with_format(cell: Column, fmt: str) -> Column:
    """Parse a valid date in a format such as d.M.yyyy as a ``timestamp_ntz`` at midnight.

    M and d match one or two digits.

    Raises:
        ValueError: If the format is not exactly one year, month and day field, with any separators.
    """
    tokens = re.findall("y+|M+|d+|.", fmt)
    fields = [token for token in tokens if token.isalpha()]
    if sorted(field[0] for field in fields) != ["M", "d", "y"] or set(fields) - set(
        _DATE_FIELDS
    ):
        raise ValueError(
            f"A date layout needs yyyy, M or MM, and d or dd, unlike {fmt!r}"
        )
    pattern = (
        rf"\A{''.join(_DATE_FIELDS.get(token, re.escape(token)) for token in tokens)}\z"
    )
    text = trim(cell)
    iso_text = regexp_replace(text, pattern, "${year}-${month}-${day}")
    return when(text.rlike(pattern), iso_text).try_cast("timestamp_ntz")


def is_unparseable(cell: Column, parsed: Column) -> Column:
    """Return whether a non-missing cell failed to parse."""
    return present(cell).isNotNull() & parsed.isNull()
