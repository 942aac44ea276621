"""Strict CSV validation and parsing.

A line is *well-formed* if, ignoring one trailing carriage return, each field either has no quotes
or is fully quoted with inner quotes doubled. Spark's built-in CSV reader repairs malformed quoting
instead of reporting it, which would silently load prices into the wrong columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r'[^",]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_TEXT_PATTERN})'
_DELIMITED_FIELD_PATTERN = (
    rf'"?+((?<="){_QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})"?,'
)


def is_well_formed(line: Column, field_count: int | None = None) -> Column:
    """Check that the line is well-formed and has exactly ``field_count`` fields, if specified."""
    quantifier = "*" if field_count is None else f"{{{field_count - 1}}}"
    return strip_trailing_cr(line).rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a well-formed line into unquoted, unescaped values. Empty fields become null."""
    terminated_line = concat(strip_trailing_cr(line), lit(","))
    fields = regexp_extract_all(terminated_line, lit(_DELIMITED_FIELD_PATTERN), 1)
    return transform(
        fields, lambda field: when(field != "", replace(field, lit('""'), lit('"')))
    )


def strip_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
