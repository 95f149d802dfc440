"""Strict parsing of individual CSV lines.

Spark's ``from_csv`` repairs stray quotes, trims numbers and requires one schema for all lines. These
expressions do none of that, so a feed's malformed lines can be detected and quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.values import finite_or_null

# Matches an RFC 4180 field. Possessive quantifiers prevent a stack overflow on long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"

_INTEGER = r"\A-?[0-9]++\z"
TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z",
    "timestamp_ntz": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is null, empty or incorrectly quoted."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_LINE), quoted_fields)
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field without trimming it. An empty field, quoted or not, yields null."""
    unquoted = F.substring(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def parse_value(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``, returning null if it is malformed or out of range."""
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    return F.when(
        text.rlike(TYPE_PATTERNS[data_type]),
        finite_or_null(value) if data_type == "double" else value,
    )
