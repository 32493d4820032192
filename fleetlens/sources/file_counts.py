"""Detect missing data files in a table.

A partially copied table still has valid footers, so its reports would silently show fewer rows. Each table is
therefore written with a manifest of file counts per partition. Spark lists the files anyway, so the check costs only
one small read. Files added later are not an error.
"""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetlens.sources.footers import list_data_files
from fleetlens.storage.location import Location

FILE_COUNTS_FILENAME = "_files.json"


class IncompletePartition(NamedTuple):
    """A partition's path (``folder``), its number of missing ``files``, and the error message (``fault``)."""

    folder: str
    files: int
    fault: str


def write_file_counts(table_dir: Location, file_uris: Iterable[str]) -> None:
    """Write a manifest of file counts per partition to a new table's directory."""
    (table_dir / FILE_COUNTS_FILENAME).write_text(
        json.dumps(_count_files_by_partition(file_uris), sort_keys=True)
    )


def read_file_counts(table_dir: Location) -> dict[str, int]:
    """Return the recorded file count per partition path (e.g. ``a=1/b=2/``), or ``{}`` if there is no manifest."""
    manifest = table_dir / FILE_COUNTS_FILENAME
    return (
        json.loads(manifest.read_text())
        if table_dir.is_folder() and manifest.exists()
        else {}
    )


def find_incomplete_partitions(
    df: DataFrame, table_name: str, expected_counts: Mapping[str, int]
) -> list[IncompletePartition]:
    """Return the partitions of ``df`` that have fewer files than recorded in ``expected_counts``."""
    if not expected_counts:
        return []
    return [
        IncompletePartition(
            partition,
            num_missing,
            f"table {table_name} has lost {num_missing} of the {expected_counts[partition]} files in {partition or 'its folder'}",
        )
        for partition, num_missing in sorted(
            (
                Counter(expected_counts)
                - _count_files_by_partition(list_data_files(df))
            ).items()
        )
    ]


def _count_files_by_partition(file_uris: Iterable[str]) -> Counter[str]:
    def get_partition_path(uri: str) -> str:
        reversed_segments = takewhile(
            lambda segment: "=" in segment, reversed(uri.split("/")[:-1])
        )
        return "".join(reversed([f"{segment}/" for segment in reversed_segments]))

    return Counter(map(get_partition_path, file_uris))
