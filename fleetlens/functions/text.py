"""String predicates and helpers that follow the server's collation.

All comparisons are case-insensitive. Equality, grouping and sorting also ignore trailing spaces; prefix, suffix
and substring checks do not. Every predicate returns null for null input.
"""

import json
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName


def fold(text: ColumnOrName) -> Column:
    """Return the collation key for comparing, grouping and sorting: lowercased, with trailing spaces trimmed."""
    return F.lower(F.rtrim(text))


def has_text(text: ColumnOrName) -> Column:
    """Check whether the string contains any character other than a space."""
    return F.rtrim(text) != ""


def equals_any(text: ColumnOrName, *values: str) -> Column:
    """Check whether the string equals any of the values, ignoring case and trailing spaces."""
    return fold(text).isin([value.lower() for value in values])


def starts_with_any(text: ColumnOrName, *prefixes: str) -> Column:
    """Check whether the string starts with any of the prefixes, ignoring case."""
    lowered = F.lower(text)
    return reduce(or_, (lowered.startswith(prefix.lower()) for prefix in prefixes))


def ends_with_any(text: ColumnOrName, *suffixes: str) -> Column:
    """Check whether the string ends with any of the suffixes, ignoring case."""
    lowered = F.lower(text)
    return reduce(or_, (lowered.endswith(suffix.lower()) for suffix in suffixes))


def contains_any(text: ColumnOrName, *substrings: str) -> Column:
    """Check whether the string contains any of the substrings, ignoring case."""
    lowered = F.lower(text)
    return reduce(
        or_, (lowered.contains(substring.lower()) for substring in substrings)
    )


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def replace_tabs_and_newlines(text: ColumnOrName, replacement: str = "") -> Column:
    """Replace every tab, line feed and carriage return with ``replacement``."""
    return F.regexp_replace(text, "[\t\n\r]", replacement)


def string_map_literal(entries: Mapping[str, str]) -> Column:
    """Build a ``map<string,string>`` literal. It is passed as a single JSON value, which Spark constant-folds."""
    return F.from_json(F.lit(json.dumps(entries)), "map<string,string>")
