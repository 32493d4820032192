"""Enforcement reports: blocked files, block causes and time to approval."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.paths import full_path, is_logon_share, is_network_path
from fleetlens.functions.text import contains_any, fold, has_text, starts_with_any
from fleetlens.functions.times import seconds_between
from fleetlens.operators.grouping import collapse
from fleetlens.operators.joins import (
    Lookup,
    join_lookups,
    fits_broadcast,
    materialize_for_joins,
)
from fleetlens.operators.ordering import top_n_per_group
from fleetlens.period import Period
from fleetlens.plans.details import (
    DETAIL_ID_COLUMNS,
    combine_lookups_by_role,
    build_text_lookups,
)
from fleetlens.plans.lookups import (
    files,
    build_host_lookup,
    names,
    build_path_lookup,
    build_policy_lookup,
)
from fleetlens.plans.profiles import PROFILE_DEFAULTS, ProfileLookups
from fleetlens.plans.vocabulary import (
    ANY_APPROVAL,
    ENFORCEMENT,
    ENFORCEMENT_NOT_ALLOWED,
    EXECUTION_BLOCK,
    subtype_text,
)
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot
from fleetlens.storage.scratch import materialize

# File profile columns used as grouping keys in the block analysis.
_PROFILE_OUTPUT_COLUMNS = (
    "file_hash",
    "file_state",
    "file_trust",
    "file_flags",
    "publisher",
    "publisher_state",
    "publisher_trust",
)


def enforcement_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return every block, prompt and termination event with its outcome, category and acting process."""
    snapshot = open_snapshot(spark, source)
    events = (
        snapshot.events()
        .filter(ENFORCEMENT.test(snapshot))
        .select(
            "event_id",
            "subtype",
            "host_id",
            "process_pathname_id",
            "process_filename_id",
        )
    )
    enriched = join_lookups(
        events,
        build_host_lookup(snapshot, "platform_code"),
        names(snapshot, "process_"),
        build_path_lookup(snapshot, "process_"),
    )
    return _classify_blocks(enriched, snapshot).select(
        "event_id",
        "block_subtype",
        "block_outcome",
        "block_category",
        "block_process_full",
    )


def _classify_blocks(events: DataFrame, snapshot: Snapshot) -> DataFrame:
    is_prompt = contains_any("block_subtype", "prompt")
    outcome = (
        F.when(contains_any("block_subtype", "allow"), "Allowed")
        .when(is_prompt & contains_any("block_subtype", "block"), "Blocked (prompt)")
        .when(is_prompt, "Prompted")
        .otherwise("Blocked")
    )
    category = (
        F.when(starts_with_any("block_subtype", "Write"), "Write")
        .when(starts_with_any("block_subtype", "Process termination"), "Termination")
        .otherwise("Execution")
    )
    process_full_path = full_path("process_path", "process_name", "platform_code")
    return events.withColumn("block_subtype", subtype_text(snapshot)).withColumns(
        {
            "block_outcome": outcome,
            "block_category": category,
            "block_process_full": process_full_path,
        }
    )


def block_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the likely cause of each enforcement event from the file and process paths or current approvals."""
    snapshot = open_snapshot(spark, source)
    id_columns = (
        "antibody_id",
        "root_antibody_id",
        "process_antibody_id",
        "pathname_id",
        "process_pathname_id",
    )
    events = (
        snapshot.events()
        .filter(ENFORCEMENT.test(snapshot))
        .select("event_id", *id_columns)
    )
    approval_lookups = _build_approval_lookups(ProfileLookups(snapshot, events))
    enriched = join_lookups(
        events,
        *approval_lookups,
        build_path_lookup(snapshot, "process_"),
        build_path_lookup(snapshot),
    )
    return enriched.select("event_id", _block_cause().alias("cause"))


def location_cause(path_column: str, process_path_column: str) -> Column:
    """Derive the block cause from the file and process paths, or null if both are local."""
    return (
        F.when(is_logon_share(path_column), "Logon Script")
        .when(
            is_network_path(path_column),
            F.when(
                is_network_path(process_path_column), "Remote Application"
            ).otherwise("Remote Execution"),
        )
        .when(
            ~is_network_path(path_column) & is_network_path(process_path_column),
            "Remote Writing Local",
        )
    )


def _build_approval_lookups(
    profiles: ProfileLookups, *profile_columns: str
) -> list[Lookup]:
    """Build approval lookups for the root file, the process and the file itself, in that order.

    The last lookup also includes ``profile_columns``. Each approval is a struct, so that an approved publisher with
    a null name still counts as a match. Approvals are inherited only from installers with an approved publisher.
    These are a small subset of the catalogue, so their size is checked separately for broadcasting.
    """
    publisher_approval = F.expr(
        "if(has_approved_signer, struct('Approved Publisher: ' || publisher AS label), NULL)"
    )
    file_approval = F.when(
        has_text("file_state_reason"),
        F.expr("struct('Approved: ' || file_state_reason AS label)"),
    )
    installers = profiles.frame.filter("is_installer AND has_approved_signer")
    inherited_approvals = installers.select(
        "antibody_id", publisher_approval.alias("approval")
    )
    if not fits_broadcast(inherited_approvals):
        inherited_approvals = materialize(inherited_approvals)
    return [
        *(
            files(
                inherited_approvals,
                F.col("approval").alias(f"{role}approval"),
                role=role,
            )
            for role in ("root_", "process_")
        ),
        profiles.lookup(
            *profile_columns,
            F.coalesce(file_approval, publisher_approval).alias("approval"),
        ),
    ]


def _block_cause() -> Column:
    approval = F.expr(
        "coalesce(approval, root_approval, process_approval, struct('Unapproved' AS label))"
    )
    return F.coalesce(location_cause("path", "process_path"), approval["label"])


def block_analysis(
    spark: SparkSession,
    source: Source,
    *,
    period: Period | None = None,
    include_allowed: bool = False,
) -> DataFrame:
    """Count enforcement events by day, host, user, process, outcome, cause and file.

    The period defaults to the last two weeks. Blocked programs tend to be retried, so events are pre-aggregated
    by their ids before the lookups are joined.
    """
    snapshot = open_snapshot(spark, source)
    event_filter = ENFORCEMENT if include_allowed else ENFORCEMENT_NOT_ALLOWED
    counts = (
        snapshot.events(period or Period.ending(snapshot.as_of, days=14))
        .filter(event_filter.test(snapshot))
        .groupBy(
            F.expr("date(event_time) AS day"), "subtype", "username", *DETAIL_ID_COLUMNS
        )
        .count()
    )
    text_lookups = build_text_lookups(snapshot)
    counts = materialize_for_joins(
        counts, snapshot.table("antibodies"), *(lookup.frame for lookup in text_lookups)
    )
    *inherited_approval_lookups, profile_lookup = _build_approval_lookups(
        ProfileLookups(snapshot, counts), *_PROFILE_OUTPUT_COLUMNS
    )
    enriched = join_lookups(
        counts,
        *combine_lookups_by_role(counts, [*inherited_approval_lookups, *text_lookups]),
        profile_lookup,
    )
    report_rows = (
        _classify_blocks(enriched, snapshot)
        .withColumn("rule_name", _block_cause())
        .fillna(
            dict.fromkeys(["path", "name", *_PROFILE_OUTPUT_COLUMNS], "")
            | PROFILE_DEFAULTS
        )
        .selectExpr(
            "day",
            "hostname AS computer_name",
            "policy_name AS policy",
            "username AS user_name",
            "block_subtype",
            "block_outcome",
            "block_category",
            "block_process_full",
            "rule_name",
            "path AS file_path",
            "name AS file_name_short",
            *_PROFILE_OUTPUT_COLUMNS,
            "count",
        )
    )
    return collapse(
        report_rows, report_rows.columns[:-1], F.expr("sum(count) AS event_count")
    )


def top_blocked_files(
    spark: SparkSession, source: Source, *, period: Period | None = None, top: int = 20
) -> DataFrame:
    """Return the files blocked on the most hosts per policy. The period defaults to the last two weeks."""
    snapshot = open_snapshot(spark, source)
    blocks = (
        snapshot.events(period or Period.ending(snapshot.as_of, days=14))
        .filter(EXECUTION_BLOCK.test(snapshot))
        .filter("antibody_id != 0")
        .select(
            "host_id", "antibody_id", "event_time", fold("username").alias("account")
        )
    )
    file_stats = (
        join_lookups(blocks, build_policy_lookup(snapshot))
        .groupBy("policy", "antibody_id")
        .agg(
            F.expr("count(DISTINCT host_id) AS host_count"),
            F.expr("count(*) AS block_count"),
            F.expr("count(DISTINCT account) AS user_count"),
            F.expr("max(event_time) AS last_blocked"),
        )
    )
    sort_order = [F.desc("host_count"), F.desc("block_count"), "antibody_id"]
    return (
        top_n_per_group(file_stats, ["policy"], sort_order, top, "file_rank")
        .join(
            snapshot.table("antibodies").select("antibody_id", "file_hash"),
            "antibody_id",
            "left",
        )
        .select(
            "policy",
            "file_rank",
            "antibody_id",
            "file_hash",
            "host_count",
            "block_count",
            "user_count",
            "last_blocked",
        )
    )


def block_to_approval_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the time from first block to approval per host and file, with block counts before and after approval."""
    snapshot = open_snapshot(spark, source)
    join_keys = ("host_id", "antibody_id")
    events = snapshot.events().filter(
        "host_id IS NOT NULL AND event_time IS NOT NULL AND antibody_id != 0"
    )
    blocks = events.filter(EXECUTION_BLOCK.test(snapshot)).select(
        *join_keys, "event_time"
    )
    approvals = events.filter(ANY_APPROVAL.test(snapshot)).select(
        *join_keys, "event_time"
    )

    first_blocks = blocks.groupBy(*join_keys).agg(
        F.expr("min(event_time) AS first_blocked")
    )
    first_approvals = (
        join_lookups(approvals, Lookup(first_blocks, *join_keys), how="inner")
        .filter("event_time >= first_blocked")
        .groupBy(*join_keys)
        .agg(F.expr("min(event_time) AS approved_at"))
    )
    return (
        join_lookups(blocks, Lookup(first_approvals, *join_keys))
        .groupBy(*join_keys)
        .agg(
            F.expr("min(event_time) AS first_blocked"),
            F.expr("min(approved_at) AS approved_at"),
            seconds_between(F.min("event_time"), F.min("approved_at")).alias(
                "wait_seconds"
            ),
            F.expr(
                "count_if(approved_at IS NULL OR event_time <= approved_at) AS blocks_before"
            ),
            F.expr("count_if(event_time > approved_at) AS blocks_after"),
        )
    )
