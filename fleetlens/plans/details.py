"""Event enrichment: paths, file profile, the file's state on the host, and its originating process or installer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import has_mask
from fleetlens.functions.paths import full_path
from fleetlens.functions.text import has_text, replace_tabs_and_newlines, null_to_empty
from fleetlens.operators.bloom import bloom_prefilter
from fleetlens.operators.joins import (
    Lookup,
    NullSafeLookup,
    combine_lookups,
    join_lookups,
    join_nested_lookups,
    fits_broadcast,
    prune_lookup,
    materialize_for_joins,
)
from fleetlens.plans.lookups import build_host_lookup, names, build_path_lookup
from fleetlens.plans.profiles import PROFILE_COLUMNS, PROFILE_DEFAULTS, ProfileLookups
from fleetlens.plans.vocabulary import HAS_RUN_MASK, subtype_text
from fleetlens.sources.prepared import PreparedTable
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot
from fleetlens.storage.scratch import materialize

FILE_ID_COLUMNS = ("antibody_id", "pathname_id", "filename_id")
PROCESS_ID_COLUMNS = tuple(f"process_{name}" for name in FILE_ID_COLUMNS)

# Composite key of a file instance on a host.
INSTANCE_KEY = ("host_id", *FILE_ID_COLUMNS)

# Unique key of a row-numbered event. It includes the file ids so that the event is co-partitioned with its file.
ROW_KEY = (*FILE_ID_COLUMNS, "host_id", "row_no")

# Ids of a file's origin: its installer and the acting process.
_ORIGIN_ID_COLUMNS = ("root_antibody_id", *PROCESS_ID_COLUMNS)

# Join keys needed to look up an event's details.
DETAIL_ID_COLUMNS = (*INSTANCE_KEY, *_ORIGIN_ID_COLUMNS)

# Maps each output column for the root file (process or installer) to its source profile column.
_ROOT_COLUMNS = {
    "root_hash": "file_hash",
    "root_publisher": "publisher",
    "root_publisher_state": "publisher_state",
    "root_publisher_trust": "publisher_trust",
    "root_company": "company",
    "root_product": "product",
    "root_trust": "file_trust",
    "root_file_flags": "file_flags",
}

DETAIL_COLUMNS = (
    "process_short",
    "process_full",
    "file_path",
    "file_name_short",
    "file_name_full",
    "file_prevalence",
    "file_state",
    "file_state_reason",
    "file_first_execution",
    "executed",
    "local_state",
    "file_trust",
    "file_flags",
    "publisher",
    "publisher_state",
    "publisher_trust",
    "company",
    "product",
    "program_name",
    "file_hash",
    *_ROOT_COLUMNS,
)

_ROOT_DEFAULTS = {
    root_col: PROFILE_DEFAULTS[profile_col]
    for root_col, profile_col in _ROOT_COLUMNS.items()
    if profile_col in PROFILE_DEFAULTS
}


def event_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return all events with :data:`DETAIL_COLUMNS`: one row per matching instance, or one row if none matches."""
    snapshot = open_snapshot(spark, source)
    events = snapshot.events().select("event_id", *DETAIL_ID_COLUMNS)
    lookups = build_text_lookups(snapshot, of_host=())
    return with_details(events, snapshot, *lookups).selectExpr(
        "event_id", *DETAIL_COLUMNS
    )


def build_text_lookups(
    snapshot: Snapshot, of_host: Sequence[str] = ("hostname", "policy_name")
) -> list[Lookup]:
    """Build the lookups that resolve an event's ids to file, process and host names."""
    return [
        names(snapshot),
        build_host_lookup(snapshot, *of_host, "platform_code"),
        names(snapshot, "process_"),
        build_path_lookup(snapshot, "process_"),
        build_path_lookup(snapshot),
    ]


def with_details(
    events: DataFrame,
    snapshot: Snapshot,
    *lookups: Lookup,
    apart: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add :data:`DETAIL_COLUMNS` to events that have :data:`DETAIL_ID_COLUMNS`.

    ``lookups`` are joined in the same step, and must include :func:`build_text_lookups` unless the events have
    those columns already. The root columns all describe the acting process if its hash is known, and the
    installer otherwise. Wide event columns can be passed in ``apart``, as separate DataFrames keyed by
    :data:`ROW_KEY`, so that they only go through the final shuffle.
    """
    enriched = _join_detail_lookups(
        events, snapshot, lookups, [NullSafeLookup(df, *ROW_KEY) for df in apart]
    )
    executed = F.when(has_mask("local_flags", HAS_RUN_MASK), "Yes").when(
        F.expr("local_flags != 0"), "No"
    )
    return (
        enriched.withColumns(
            {
                "process_short": null_to_empty("process_name"),
                "process_full": replace_tabs_and_newlines(
                    full_path("process_path", "process_name", "platform_code")
                ),
                "file_path": replace_tabs_and_newlines("path"),
                "file_name_short": replace_tabs_and_newlines("name"),
                "file_name_full": replace_tabs_and_newlines(
                    full_path("path", "name", "platform_code")
                ),
                "executed": null_to_empty(executed),
                "local_state": F.coalesce(
                    snapshot.label("local_state", F.nullifzero("local_state")),
                    F.lit("Deleted"),
                ),
            }
        )
        .fillna(PROFILE_DEFAULTS | _ROOT_DEFAULTS)
        .selectExpr("*", "explode(sequence(1, coalesce(copies, 1))) AS copy_no")
    )


def _join_detail_lookups(
    events: DataFrame,
    snapshot: Snapshot,
    lookups: Sequence[Lookup],
    apart: Sequence[Lookup],
) -> DataFrame:
    """Join the detail lookups to the events, choosing the join strategy by input size.

    If neither the events nor the catalogue can be broadcast, each distinct origin and file is enriched once.
    The events are then shuffled once by origin, and once by file for its profile, path, name and state on the host.
    """
    tables = [
        snapshot.table("antibodies"),
        snapshot.table("antibody_instances"),
        *(lookup.frame for lookup in lookups),
    ]
    events = materialize_for_joins(events, *tables)
    profiles = ProfileLookups(snapshot, events)
    instance_lookup = _build_instance_lookup(snapshot, events)
    root_lookup = profiles.lookup(
        *(
            F.col(profile_col).alias(root_col)
            for root_col, profile_col in _ROOT_COLUMNS.items()
        ),
        role="true_root_",
    )
    profile_lookup = profiles.lookup(*PROFILE_COLUMNS)
    if fits_broadcast(events) or fits_broadcast(profiles.frame):
        # Join the narrowest lookups first, so that the rows stay narrow through most of the shuffles.
        return join_lookups(
            _with_effective_root(events, profiles),
            instance_lookup,
            *combine_lookups_by_role(events, lookups),
            root_lookup,
            profile_lookup,
            *apart,
        )

    large_lookups = [lookup for lookup in lookups if not fits_broadcast(lookup.frame)]
    process_lookups = _filter_lookups_by_key(large_lookups, PROCESS_ID_COLUMNS)
    file_lookups = _filter_lookups_by_key(large_lookups, FILE_ID_COLUMNS)
    other_lookups = [
        prune_lookup(events, lookup)
        for lookup in lookups
        if lookup not in process_lookups + file_lookups
    ]
    broadcast_lookups = [
        lookup for lookup in other_lookups if fits_broadcast(lookup.frame)
    ]

    origins = _with_effective_root(
        materialize(events.select(*_ORIGIN_ID_COLUMNS).distinct()), profiles
    )
    origin_lookup = NullSafeLookup(
        materialize(
            join_lookups(origins, *process_lookups, root_lookup).drop(*root_lookup.keys)
        ),
        *_ORIGIN_ID_COLUMNS,
    )
    events_with_origin = join_lookups(
        events,
        *(lookup for lookup in other_lookups if lookup not in broadcast_lookups),
        origin_lookup,
    )

    nested_lookups = [
        Lookup(
            join_lookups(
                materialize(events.select(profile_lookup.keys).distinct()),
                profile_lookup,
            ),
            *profile_lookup.keys,
        )
    ]
    if file_lookups:
        enriched_files = materialize(
            join_lookups(
                materialize(events.select(*FILE_ID_COLUMNS).distinct()), *file_lookups
            )
        )
        nested_lookups.append(NullSafeLookup(enriched_files, *FILE_ID_COLUMNS))
    nested_lookups.append(Lookup(instance_lookup.frame, *FILE_ID_COLUMNS, "host_id"))
    return join_lookups(
        join_nested_lookups(events_with_origin, *nested_lookups, *apart, like=events),
        *broadcast_lookups,
    )


def combine_lookups_by_role(
    events: DataFrame, lookups: Sequence[Lookup]
) -> list[Lookup]:
    """Combine the large process lookups into one and the large file lookups into another, keeping the rest as is."""
    process_lookups = _filter_lookups_by_key(lookups, PROCESS_ID_COLUMNS)
    file_lookups = _filter_lookups_by_key(lookups, FILE_ID_COLUMNS)
    other_lookups = [
        lookup for lookup in lookups if lookup not in process_lookups + file_lookups
    ]
    return [
        *other_lookups,
        *combine_lookups(events, *process_lookups),
        *combine_lookups(events, *file_lookups),
    ]


def _filter_lookups_by_key(
    lookups: Sequence[Lookup], key_columns: Sequence[str]
) -> list[Lookup]:
    return [lookup for lookup in lookups if lookup.keys[0] in key_columns]


def _with_effective_root(events: DataFrame, profiles: ProfileLookups) -> DataFrame:
    """Add ``true_root_antibody_id``: the process if its hash is known, otherwise the installer.

    Few files ever run as a process, so the lookup is pruned before the join.
    """
    hashed_process_lookup = profiles.lookup(
        F.expr("antibody_id AS hashed_process_id"),
        role="process_",
        only=has_text("file_hash"),
    )
    pruned_lookup = prune_lookup(events, hashed_process_lookup)
    root_id = F.coalesce("hashed_process_id", "root_antibody_id")
    events_with_root = (
        join_lookups(events, pruned_lookup)
        .withColumn("true_root_antibody_id", root_id)
        .drop("hashed_process_id")
    )
    return (
        events_with_root
        if fits_broadcast(pruned_lookup.frame)
        else materialize(events_with_root)
    )


def _count_duplicate_instances(instances: DataFrame) -> DataFrame:
    """Collapse duplicate instances into one row with a ``copies`` count, so that each is joined only once."""
    return instances.groupBy(*INSTANCE_KEY, "local_state", "local_flags").agg(
        F.expr("count(*) AS copies")
    )


INSTANCE_STATES = PreparedTable(
    "instance_states",
    ("antibody_instances",),
    INSTANCE_KEY,
    lambda snapshot: _count_duplicate_instances(snapshot.table("antibody_instances")),
)


def _build_instance_lookup(snapshot: Snapshot, events: DataFrame) -> Lookup:
    """Build the instance lookup, Bloom-filtering a large inventory by the events' keys before any shuffle.

    The prepared table is already aggregated and bucketed by instance key. It is shuffled only if a hot key must be
    salted, or to avoid a shuffle of the events.
    """

    def prefilter(df: DataFrame) -> DataFrame:
        return (
            df
            if fits_broadcast(df)
            else bloom_prefilter(df, events, [*FILE_ID_COLUMNS, "host_id"])
        )

    prepared = INSTANCE_STATES.read(snapshot)
    return Lookup(
        (
            _count_duplicate_instances(prefilter(snapshot.table("antibody_instances")))
            if prepared is None
            else prefilter(prepared)
        ),
        *INSTANCE_KEY,
    )


def with_common_event_columns(events: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add the leading columns shared by the event reports: day, computer name, policy, user name and subtype."""
    column_mapping = {
        "hostname": "computer_name",
        "policy_name": "policy",
        "username": "user_name",
    }
    return events.withColumnsRenamed(column_mapping).withColumns(
        {"day": F.to_date("event_time"), "subtype": subtype_text(snapshot)}
    )
