"""Text normalization and strict parsing of strings into typed values."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, translate, trim, when

DECIMAL_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\s*\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Possessive quantifiers and lookahead keep Java's regex engine from recursing on very long statements.
STRING_LITERAL_PATTERN = r"(?:'[^']*+')++"
PARAMETER_PATTERN = r"\$\d+"
NUMBER_PATTERN = r"(?<!\w)\d+(?:\.\d+)?"
NON_FINAL_PLACEHOLDER_PATTERN = r"\? ?, ?(?=\?)"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``, returning null if it is malformed or out of range.

    Decimals are rounded to their scale, half away from zero. Timestamps must be valid and in
    ``yyyy-MM-dd HH:mm:ss`` format, whereas a plain cast would also accept a bare year or date.
    """
    value = text.try_cast(data_type)
    if data_type.startswith("decimal"):
        return when(text.rlike(DECIMAL_PATTERN), value)
    if data_type.startswith("timestamp"):
        return when(text.rlike(TIMESTAMP_PATTERN), value)
    return value


def statement_fingerprint(statement_col: str) -> Column:
    """Fingerprint SQL: replace literals, parameters and lists of them with ``?``, and normalize case and whitespace."""
    normalized = col(statement_col)
    for pattern in (STRING_LITERAL_PATTERN, PARAMETER_PATTERN, NUMBER_PATTERN):
        normalized = regexp_replace(normalized, pattern, "?")
    normalized = trim(regexp_replace(normalized, r"\s+", " "))
    return ascii_lower(regexp_replace(normalized, NON_FINAL_PLACEHOLDER_PATTERN, ""))
