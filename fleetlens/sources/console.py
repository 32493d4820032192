"""Import the two lists that can only be exported from the server's console and are included in a report bundle."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from fleetlens.sources.csv import read_text_table
from fleetlens.storage.location import Location, PathLike

log = logging.getLogger(__name__)

# Supported export kinds. The report tool identifies each one by finding this string in the file name.
CONSOLE_EXPORT_KINDS = ("Computers", "CustomRules")


def get_bundle_file_name(kind: str, file_name: str) -> str:
    """Return ``file_name``, prefixed with ``kind`` unless it already contains it (case-insensitive)."""
    return file_name if kind.lower() in file_name.lower() else f"{kind}_{file_name}"


def validate_console_kinds(kinds: Iterable[str]) -> None:
    """Raise ``ValueError`` if any export kind is unknown."""
    if unknown_kinds := set(kinds) - set(CONSOLE_EXPORT_KINDS):
        raise ValueError(
            f"unknown console exports {sorted(unknown_kinds)}; the kinds are {CONSOLE_EXPORT_KINDS}"
        )


def copy_console_exports(
    exports: Mapping[str, PathLike | None], bundle: Location
) -> list[Location]:
    """Copy each export into the bundle unchanged. A missing export only logs a warning.

    Raises ``FileExistsError`` if the bundle already has a file with the same name but different content.
    """
    validate_console_kinds(exports)
    destinations = []
    for kind in CONSOLE_EXPORT_KINDS:
        if exports.get(kind) is None:
            log.warning(
                "No %s export was given; add one to %s before the bundle is used",
                kind,
                bundle,
            )
        elif not (export := Location(bundle.spark, exports[kind])).exists():
            log.warning("The %s export %s does not exist and is left out", kind, export)
        else:
            destinations.append(bundle / get_bundle_file_name(kind, export.name))
            if not destinations[-1].exists():
                export.copy_to(destinations[-1])
            elif not export.has_same_content(destinations[-1]):
                raise FileExistsError(
                    f"{destinations[-1]} differs from {export}; remove it to take in the new export"
                )
    return destinations


def import_console_exports(
    exports: Mapping[str, PathLike | None], bundle: Location
) -> dict[str, DataFrame]:
    """Copy the exports into the bundle and load the copies as string-typed DataFrames, keyed by file name."""
    return {
        file.name: read_text_table(file)
        for file in copy_console_exports(exports, bundle)
    }
