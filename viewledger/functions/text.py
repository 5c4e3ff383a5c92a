"""Column functions for parsing numbers and comparing strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, instr, lit, lower, rlike, substr, trim, when


def as_number(text: Column | str) -> Column:
    """Cast 1 to 18 ASCII digits, optionally space-padded, to bigint. Anything else is null."""
    return when(rlike(text, lit(r"\A *[0-9]{1,18} *\z")), trim(text).cast("long"))


def sum_or_zero(values: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return coalesce(F.sum(values), lit(0))


def contains_text(text: Column | str, substring: str) -> Column:
    """Check whether `text` contains the literal `substring`, ignoring ASCII case only."""
    return rlike(text, lit(f"(?i){re.escape(substring)}"))


def equals_text(text: Column | str, expected: str) -> Column:
    """Check whether `text` equals `expected`, ignoring surrounding spaces and ASCII case."""
    return rlike(text, lit(rf"(?i)\A *{re.escape(expected.strip(' '))} *\z"))


def normalize_term(text: Column | str) -> Column:
    """Trim and lowercase a tag or search term for comparison, returning null if it is empty."""
    trimmed = trim(text)
    return when(trimmed != "", lower(trimmed))


def after_first_dash(text: Column | str) -> Column:
    """Return the text after the first dash ('1-2-3' -> '2-3'), or all of it if there is no dash."""
    return substr(text, instr(text, "-") + 1)
