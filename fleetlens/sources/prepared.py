"""Bucketed tables that are materialized once from a snapshot and reused by later reports::

    _prepared/file_profiles/<source fingerprint>-<attempt>/part-...

The directory name fingerprints the source files, and the metadata file fingerprints the table's own files. A table
with changed sources or missing files is therefore never read, and the report falls back to the snapshot.
"""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from fleetlens.sources.snapshot import Snapshot
from fleetlens.storage.buckets import read_buckets, write_buckets
from fleetlens.storage.location import Location

log = logging.getLogger(__name__)

_METADATA_FILE = "_table.json"


@dataclass(frozen=True)
class PreparedTable:
    """A table computed by ``derive`` from the snapshot's ``sources`` and bucketed by ``keys``.

    Increment ``version`` whenever the output of ``derive`` changes, to invalidate previously written tables.
    """

    name: str
    sources: tuple[str, ...]
    keys: tuple[str, ...]
    derive: Callable[[Snapshot], DataFrame]
    version: int = 1

    def read(self, snapshot: Snapshot) -> DataFrame | None:
        """Return the materialized table, or ``None`` if there is no valid, up-to-date copy for the snapshot."""
        return snapshot.shared(f"prepared {self.name}", lambda: self._find(snapshot))

    def write(self, snapshot: Snapshot, num_buckets: int) -> None:
        """Publish the table to a unique directory, so write attempts never conflict and readers are unaffected."""
        target = (
            snapshot.prepared_folder
            / self.name
            / f"{self._origin(snapshot)}-{uuid4().hex[:12]}"
        )
        with target.publishing() as staging_dir:
            written_df = write_buckets(
                self.derive(snapshot), staging_dir, self.keys, num_buckets
            )
            (staging_dir / _METADATA_FILE).write_text(
                json.dumps(
                    {"buckets": num_buckets, "files": _fingerprint_files(written_df)}
                )
            )

    def _find(self, snapshot: Snapshot) -> DataFrame | None:
        if (
            snapshot.prepared_folder is None
            or not (table_dir := snapshot.prepared_folder / self.name).exists()
        ):
            return None
        attempt_dirs = table_dir.glob(f"{self._origin(snapshot)}-*")
        for attempt_dir in (
            attempt_dir
            for attempt_dir in attempt_dirs
            if (attempt_dir / _METADATA_FILE).exists()
        ):
            metadata = json.loads((attempt_dir / _METADATA_FILE).read_text())
            try:
                df = read_buckets(
                    attempt_dir,
                    self.derive(snapshot).schema,
                    self.keys,
                    metadata["buckets"],
                )
            except AnalysisException as error:
                log.warning(
                    "The catalog does not open %s, so joins will shuffle more: %s",
                    attempt_dir,
                    error,
                )
                return None
            if _fingerprint_files(df) == metadata["files"]:
                return df
        log.warning("What %s holds is outdated or damaged, and is not used", table_dir)
        return None

    def _origin(self, snapshot: Snapshot) -> str:
        source_fingerprints = [
            _fingerprint_files(snapshot.table(source)) for source in self.sources
        ]
        definition = [self.version, self.keys, self.derive(snapshot).dtypes]
        return hashlib.sha256(
            json.dumps([definition, source_fingerprints]).encode()
        ).hexdigest()[:24]


def _fingerprint_files(df: DataFrame) -> str:
    """Hash the names, sizes and modification times of a table's files without opening them. Unaffected by a move."""
    spark = df.sparkSession
    if not (
        patterns := [Location(spark, unquote(uri)).pattern for uri in df.inputFiles()]
    ):
        return ""
    file_hash_expr = (
        "xxhash64(substring_index(path, '/', -1), length, modificationTime)"
    )
    files_df = spark.read.format("binaryFile").load(patterns)
    return files_df.selectExpr(
        f"string(sum(cast({file_hash_expr} AS decimal(28))))"
    ).first()[0]
