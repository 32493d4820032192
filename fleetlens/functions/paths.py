"""Column expressions for file paths reported by agents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName, as_column
from fleetlens.functions.text import contains_any, has_text, null_to_empty

WINDOWS_PLATFORM = 1


def full_path(
    directory: ColumnOrName, name: ColumnOrName, platform: ColumnOrName
) -> Column:
    """Join a directory and a file name, or return an empty string if either is missing. Null platform means Windows."""
    separator = F.when(as_column(platform) != WINDOWS_PLATFORM, "/").otherwise("\\")
    return null_to_empty(F.when(has_text(name), F.concat(directory, separator, name)))


def is_network_path(path: ColumnOrName) -> Column:
    """Check whether the path is a UNC path to a network share."""
    return as_column(path).startswith("\\\\")


def is_logon_share(path: ColumnOrName) -> Column:
    """Check whether the path is in a domain share that hosts logon scripts (NETLOGON or SYSVOL)."""
    return contains_any(path, "\\netlogon", "\\sysvol\\")


def directory_depth(path: ColumnOrName) -> Column:
    """Count the non-empty path segments, treating both slashes and backslashes as separators."""
    return F.regexp_count(path, F.lit(r"[^\\/]+"))


def normalize_directory(path: ColumnOrName) -> Column:
    """Lowercase the path and replace segments that vary between users, versions and runs with ``*``.

    This applies to the user directory in a profile path and to any segment with three or more digits.
    """
    user_masked_path = F.regexp_replace(
        F.lower(path), r"\A(c:\\(?:users|documents and settings)\\)[^\\]*", "$1*"
    )
    return F.regexp_replace(
        user_masked_path, r"(?<![^\\])(?:[^\\0-9]*+[0-9]){3}[^\\]*", "*"
    )
