"""Column expressions for string truncation, drug labels and keyword search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_overlap,
    concat,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    substring,
    when,
)

_NON_WORD_PATTERN = r"[^\p{L}\p{Nd}_]+"


def cut(text: Column, width: int) -> Column:
    """Truncate text to at most ``width`` code points."""
    # Check the byte length first: it needs no decoding, and nearly every value already fits.
    return when(octet_length(text) <= width, text).otherwise(substring(text, 1, width))


def name_with_code(name: Column, code: Column) -> Column:
    """Build the ``name (code)`` label for snapshot and history; null if the name is null."""
    return concat(name, lit(" ("), code, lit(")"))


def code_with_name(code: Column, name: Column) -> Column:
    """Build the ``code - name`` label for the report tables; null if the name is null."""
    return concat(code, lit(" - "), name)


def words(text: Column) -> Column:
    """Tokenize text into lowercase words made of letters, digits and underscores."""
    return array_remove(
        split(lower(regexp_replace(text, _NON_WORD_PATTERN, " ")), " "), ""
    )


def has_any_word(text: Column, keywords: Sequence[str]) -> Column:
    """Check for a whole-word match with any keyword (case-insensitive, accent-sensitive)."""
    lowercase_keywords = array(*[lower(lit(word)) for word in keywords]).cast(
        "array<string>"
    )
    return arrays_overlap(words(text), lowercase_keywords)
