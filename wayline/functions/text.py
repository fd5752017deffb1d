"""Tokenising and matching for string columns.

Only U+0020 counts as a space, and matching is case-sensitive unless stated otherwise.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, col, rtrim, split, translate, trim, when


def split_words(column: str) -> Column:
    """Split a string on spaces, dropping empty tokens."""
    return array_remove(split(column, " "), "")


def split_on_spaces(column: str) -> Column:
    """Split a string on single spaces, dropping trailing empty tokens.

    Leading and consecutive spaces produce empty tokens. An empty string yields one empty token,
    while a string containing only spaces yields null.
    """
    trimmed = rtrim(column)
    return when((trimmed != "") | (col(column) == ""), split(trimmed, " "))


def contains_ignoring_case(column: str, substring: str) -> Column:
    """Return whether a string contains ``substring``, ignoring ASCII case; accents are not folded."""
    return col(column).rlike("(?i)" + re.escape(substring))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def binary_flag(column: str, value: str) -> Column:
    """Return 1.0 if the space-trimmed string equals ``value``, otherwise 0.0 (including for null)."""
    return trim(column).eqNullSafe(value).cast("double")
