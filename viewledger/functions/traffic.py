"""Categorize referrer URLs by traffic source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from viewledger.functions.text import contains_text

Rules = Sequence[tuple[str, str]]

# (URL substring, category) pairs, in order of precedence.
# The misspelling "galeries" is kept for consistency with existing reports.
DEFAULT_RULES: Rules = (
    ("/groups/", "groups"),
    ("galleries/", "galeries"),
    ("favorites/", "favs"),
    ("/photos/tags/", "tags"),
    ("/photos", "photos"),
    ("/search", "search"),
)
OTHER_CATEGORY = "other"


def categorize_url(url: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the category of the first rule whose substring is in the URL, or 'other'."""
    return coalesce(
        *(
            when(contains_text(url, substring), category)
            for substring, category in rules
        ),
        lit(OTHER_CATEGORY),
    )


def list_categories(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the distinct categories the rules can produce, including 'other'."""
    return list(dict.fromkeys([*(category for _, category in rules), OTHER_CATEGORY]))
