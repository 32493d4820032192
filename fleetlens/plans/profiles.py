"""Per-file report attributes, and lookups that join them to events without shuffling the file catalogue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName
from fleetlens.functions.numbers import has_mask
from fleetlens.operators.joins import (
    BucketedLookup,
    Lookup,
    fits_broadcast,
    get_shuffle_partitions,
)
from fleetlens.plans.lookups import file_flags, files, is_installer, signed_files
from fleetlens.plans.vocabulary import PROGRAM_MASK, is_approved
from fleetlens.sources.prepared import PreparedTable
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot
from fleetlens.storage.scratch import materialize, materialize_bucketed

# Maps each profile column to its source SQL expression.
PROFILE_COLUMNS = {
    "file_prevalence": "usage_counter",
    "file_state": "simple_state",
    "file_state_reason": "state_source",
    "file_first_execution": "first_execution_date",
    "file_trust": "trust_value",
    "file_flags": "file_flags",
    "publisher": "publisher_name",
    "publisher_state": "if(publisher_id = 0, '', signer_state)",
    "publisher_trust": "trust_level",
    "company": "company",
    "product": "product_name",
    "program_name": "program_name",
    "file_hash": "file_hash",
}

# Defaults for null profile values, also used for files missing from the catalogue.
PROFILE_DEFAULTS = {
    "file_trust": -1,
    "publisher_state": "Unapproved",
    "publisher_trust": "",
}

_PROFILE_KEY = "antibody_id"


def file_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per catalogued file with its prevalence, state, trust, decoded flags and vendor."""
    return _build_file_profiles(open_snapshot(spark, source)).selectExpr(
        _PROFILE_KEY, *PROFILE_COLUMNS
    )


def _build_file_profiles(snapshot: Snapshot) -> DataFrame:
    boolean_cols = {
        "is_installer": is_installer(snapshot),
        "has_approved_signer": is_approved("signer_state"),
    }
    decoded_cols = {
        "file_flags": snapshot.label("file_flags", file_flags()),
        "program_name": F.when(
            has_mask("gen_flags", PROGRAM_MASK), F.col("product_name")
        ),
    }
    select_exprs = (
        f"{source_expr} AS {name}" for name, source_expr in PROFILE_COLUMNS.items()
    )
    profiles = (
        signed_files(snapshot)
        .withColumns(decoded_cols | boolean_cols)
        .selectExpr(_PROFILE_KEY, *select_exprs, *boolean_cols)
    )
    return profiles.fillna(PROFILE_DEFAULTS)


FILE_PROFILES = PreparedTable(
    "file_profiles",
    ("antibodies", "publishers", "server_lookups"),
    (_PROFILE_KEY,),
    _build_file_profiles,
)


class ProfileLookups:
    """Profile lookups for the three files each event references, sharing a single read of the catalogue.

    * If the catalogue is small enough, it is broadcast.
    * Otherwise, if the events are small enough, their file ids are broadcast to filter it with a semi join.
    * Otherwise, each role uses a bucketed join that shuffles only the events. A prepared snapshot already has
      bucketed profiles. For other snapshots they are built once and shared by all reports while the snapshot is open.

    In addition to :data:`PROFILE_COLUMNS`, a lookup may use ``is_installer`` and ``has_approved_signer``.
    """

    def __init__(self, snapshot: Snapshot, events: DataFrame):
        profiles = _build_file_profiles(snapshot)
        self._kind, self.frame = Lookup, profiles
        if fits_broadcast(profiles):
            return
        if fits_broadcast(events):
            file_ids = events.selectExpr(
                f"explode(array({_PROFILE_KEY}, root_{_PROFILE_KEY}, process_{_PROFILE_KEY})) AS {_PROFILE_KEY}"
            ).distinct()
            self.frame = materialize(
                profiles.join(F.broadcast(file_ids), _PROFILE_KEY, "left_semi")
            )
        else:
            self._kind = BucketedLookup
            self.frame = FILE_PROFILES.read(snapshot)
            if self.frame is None:
                num_buckets = get_shuffle_partitions(snapshot.spark)
                self.frame = snapshot.shared(
                    "profiles",
                    lambda: materialize_bucketed(profiles, _PROFILE_KEY, num_buckets),
                )

    def lookup(
        self, *columns: ColumnOrName, role: str = "", only: Column | None = None
    ) -> Lookup:
        """Return a lookup that adds ``columns`` for the file in ``role``, optionally filtering profiles by ``only``."""
        file_lookup = files(
            self.frame if only is None else self.frame.filter(only), *columns, role=role
        )
        return self._kind(file_lookup.frame, *file_lookup.keys)
