"""Honorific extraction from names of the form ``Surname, Title. Given names``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The line anchor and possessive quantifier keep matching time linear in the length of the name.
_HONORIFIC_PATTERN = r"(?m)^.*,([^,.\n\r\u0085\u2028\u2029]*+)\."
_SPACE_AND_CONTROLS = "".join(chr(code) for code in range(0x21))


def extract_honorific(name: Column) -> Column:
    """Extract the trimmed text between a comma and the next full stop, or null if there is no match.

    The last matching comma is used. For multiline names, only the first matching line is considered.
    """
    matches = F.regexp_extract_all(name, F.lit(_HONORIFIC_PATTERN), 1)
    return F.btrim(F.get(matches, 0), F.lit(_SPACE_AND_CONTROLS))


def map_values(value: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a value in a small, case-sensitive mapping. Unmapped values yield null."""
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup_map, value)
