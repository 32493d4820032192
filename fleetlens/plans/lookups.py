"""Lookup tables for enriching events and instances with :func:`fleetlens.operators.joins.join_lookups`.

An event references a file, path and name in several roles. ``role`` is the column prefix that selects one:
empty for the target file, ``process_`` for the acting process, ``root_`` for the installer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName
from fleetlens.functions.text import fold, starts_with_any
from fleetlens.operators.joins import BucketedLookup, Lookup, join_lookups
from fleetlens.sources.prepared import PreparedTable
from fleetlens.sources.snapshot import Snapshot


def _define_dictionary_table(
    source_table: str, key: str, source_col: str, output_col: str
) -> PreparedTable:
    def select_entries(snapshot: Snapshot) -> DataFrame:
        return snapshot.table(source_table).selectExpr(
            key, f"{source_col} AS {output_col}"
        )

    return PreparedTable(f"{output_col}_texts", (source_table,), (key,), select_entries)


PATH_TEXTS = _define_dictionary_table("pathnames", "pathname_id", "pathname_ci", "path")
NAME_TEXTS = _define_dictionary_table("filenames", "filename_id", "filename_ci", "name")


def build_path_lookup(snapshot: Snapshot, role: str = "") -> Lookup:
    """Return a lookup that adds ``path``."""
    return _texts(snapshot, PATH_TEXTS, role)


def names(snapshot: Snapshot, role: str = "") -> Lookup:
    """Return a lookup that adds ``name``."""
    return _texts(snapshot, NAME_TEXTS, role)


def _texts(snapshot: Snapshot, dictionary: PreparedTable, role: str) -> Lookup:
    prepared = dictionary.read(snapshot)
    lookup_cls, entries = (
        (Lookup, dictionary.derive(snapshot))
        if prepared is None
        else (BucketedLookup, prepared)
    )
    return lookup_cls(
        entries.toDF(*(role + name for name in entries.columns)),
        role + dictionary.keys[0],
    )


def build_host_lookup(snapshot: Snapshot, *columns: ColumnOrName) -> Lookup:
    """Return a lookup that adds the given ``hostmain`` columns."""
    return Lookup(snapshot.table("hostmain").select("host_id", *columns), "host_id")


def build_policy_lookup(snapshot: Snapshot) -> Lookup:
    """Return a lookup that adds ``policy``, the host's policy name normalized for grouping."""
    return build_host_lookup(snapshot, fold("policy_name").alias("policy"))


def files(files_df: DataFrame, *columns: ColumnOrName, role: str = "") -> Lookup:
    """Return a lookup that adds columns from ``antibodies`` or any other DataFrame with one row per file."""
    join_key = f"{role}antibody_id"
    return Lookup(
        files_df.select(F.expr(f"antibody_id AS {join_key}"), *columns), join_key
    )


def signed_files(snapshot: Snapshot) -> DataFrame:
    """Join the file catalogue to publishers, renaming the publisher's ``simple_state`` to ``signer_state``."""
    publishers = snapshot.table("publishers").withColumnRenamed(
        "simple_state", "signer_state"
    )
    return join_lookups(
        snapshot.table("antibodies"), Lookup(publishers, "publisher_id")
    )


def file_flags() -> Column:
    """Return the bitwise OR of a file's manual and generated flags."""
    return F.expr("flags | gen_flags")


def is_installer(snapshot: Snapshot) -> Column:
    """Return whether a file is flagged as an installer, whose approval propagates to the files it writes."""
    return starts_with_any(snapshot.decode("file_flags", file_flags()), "Installer")
