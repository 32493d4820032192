"""Pattern matching in the server's ``LIKE`` dialect.

``%`` matches any sequence of characters and ``_`` any single character, including newlines. ``[a-c]`` and
``[^a-c]`` are character classes; an empty or unclosed class matches nothing. The backslash is a literal
character. Spark's ``LIKE`` is not a substitute: it has no character classes and uses the backslash as an escape.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName

_CHAR_CLASS_REGEX = r"\[[^\]]*\]"
_NEVER_MATCH_REGEX = r"[^\s\S]"


def glob_to_like(glob: ColumnOrName) -> Column:
    """Convert a glob to a ``LIKE`` pattern. Nothing is escaped, so ``_`` and ``%`` in the glob become wildcards too."""
    return F.translate(glob, "*?", "%_")


def like_to_glob(pattern: ColumnOrName) -> Column:
    """Convert a ``LIKE`` pattern to the user-facing glob syntax. A literal underscore becomes a question mark."""
    return F.translate(pattern, "%_", "*?")


def like_to_regex(pattern: ColumnOrName) -> Column:
    """Convert a ``LIKE`` pattern to an equivalent Java regex that matches the entire string.

    Each ``%`` opens an atomic group. The subpattern between two ``%`` wildcards has a fixed length, so its leftmost
    match is always correct and the regex never backtracks across a ``%``.
    """
    tokens = F.regexp_extract_all(
        pattern, F.lit(rf"{_CHAR_CLASS_REGEX}|[%_\[]|[^%_\[]+"), 0
    )
    return F.concat(
        F.lit(r"(?s)\A(?>"),
        F.array_join(F.transform(tokens, _token_to_regex), ""),
        F.lit(r"\z)"),
    )


def _token_to_regex(token: Column) -> Column:
    members = F.regexp_extract_all(
        F.regexp_extract(token, r"(?s)\[\^?(.*)\]", 1), F.lit("(?s).-.|."), 0
    )
    character_class = F.concat(
        F.regexp_extract(token, r"\[\^?", 0),
        F.array_join(F.transform(members, _class_member_to_regex), ""),
        F.lit("]"),
    )
    return (
        F.when(token == "%", ")(?>.*?")
        .when(token == "_", ".")
        .when(token.isin("[", "[]", "[^]"), _NEVER_MATCH_REGEX)
        .when(token.startswith("["), character_class)
        .otherwise(F.regexp_replace(token, r"\p{Punct}", r"\\$0"))
    )


def _class_member_to_regex(member: Column) -> Column:
    low = F.ascii(member)
    high = F.ascii(F.substring(member, -1, 1))
    return F.when(low <= high, F.format_string(r"\x{%x}-\x{%x}", low, high)).otherwise(
        _NEVER_MATCH_REGEX
    )


def compile_like_pattern(pattern: ColumnOrName) -> Column:
    """Precompute, once per pattern, the struct that :func:`matches_like_pattern` uses for each string."""
    return F.struct(
        F.regexp_extract(pattern, r"\A[^%_\[]*", 0).alias("head"),
        F.regexp_extract(pattern, r"[^%_\]]*\z", 0).alias("tail"),
        F.regexp_like(pattern, F.lit(r"\A(?:%+[^%_\[\]]*|[^%_\[]*%+)\z")).alias(
            "ends_decide"
        ),
        like_to_regex(pattern).alias("regex"),
    )


def matches_like_pattern(text: Column, compiled: Column) -> Column:
    """Check whether a string matches a pattern compiled by :func:`compile_like_pattern`.

    Spark recompiles a regex stored in a column for every row, so the pattern's literal prefix and suffix
    are checked first. This short-circuits nearly every comparison.
    """
    affixes_match = text.startswith(compiled["head"]) & text.endswith(compiled["tail"])
    return F.when(
        affixes_match, compiled["ends_decide"] | F.regexp_like(text, compiled["regex"])
    ).otherwise(False)


def tokenize_paths(*paths: Column) -> Column:
    """Split paths on slashes, backslashes and dots into distinct tokens, always including the empty token."""
    joined = F.concat_ws("/", F.lit(""), *paths)
    for delimiter in "\\.":
        joined = F.replace(joined, F.lit(delimiter), F.lit("/"))
    return F.array_distinct(F.split(joined, "/"))


def required_tokens(*patterns: Column) -> Column:
    """Return the tokens (see :func:`tokenize_paths`) that any strings matching these patterns must contain."""
    without_classes = (
        F.regexp_replace(pattern, _CHAR_CLASS_REGEX, "_") for pattern in patterns
    )
    return F.filter(
        tokenize_paths(*without_classes), lambda token: ~token.rlike("[%_]")
    )
