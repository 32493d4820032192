"""Queries on inventory approval coverage, by approval type and by rule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import decimal_ratio, has_mask
from fleetlens.functions.paths import is_network_path
from fleetlens.functions.text import equals_any, fold, starts_with_any
from fleetlens.operators.frames import join_aggregates
from fleetlens.operators.grouping import collapse
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.operators.ordering import exact_median
from fleetlens.period import Period
from fleetlens.plans.details import (
    DETAIL_COLUMNS,
    DETAIL_ID_COLUMNS,
    build_text_lookups,
    with_details,
    with_common_event_columns,
)
from fleetlens.plans.hosts import host_status, get_live_hosts
from fleetlens.plans.lookups import files, signed_files
from fleetlens.plans.rules import custom_rule_id, build_rule_name_lookup
from fleetlens.plans.vocabulary import (
    CUSTOM_RULE_APPROVAL,
    HAS_RUN_MASK,
    RULE_APPROVAL,
    is_approved,
    is_locally_approved,
    is_new_unapproved,
    subtype_text,
)
from fleetlens.sources.snapshot import Source, open_snapshot
from fleetlens.storage.scratch import checkpoint

# Prefixes of param1 indicating that the agent saw the file being written, rather than discovering an existing file.
WRITE_DISCOVERY_PREFIXES = (
    "DiscoveredBy[Kernel:Creat",
    "DiscoveredBy[Kernel:MmapW",
    "DiscoveredBy[Kernel:Renam",
    "DiscoveredBy[Kernel:Write",
    "DiscoveredBy[MSICallback]",
)

# Built-in rule whose routine approvals would otherwise dominate the results.
TRUSTED_PROCESS_RULE = "Approve writes from trusted processes"


def inventory_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each host's file instances by approval type: global, initial scan, rule or unapproved.

    ``local_policy`` is the subset of the initial scan that is also trusted by reputation or publisher. The
    categories overlap: a globally approved file can still be unapproved on a host.
    """
    snapshot = open_snapshot(spark, source)
    instances = snapshot.table("antibody_instances").select(
        "host_id",
        "antibody_id",
        "antibody_instance_group_id",
        is_locally_approved().alias("is_local"),
    )
    file_lookup = files(
        signed_files(snapshot),
        is_approved().alias("is_global"),
        equals_any("state_source", "Trusted Directory").alias("by_directory"),
        equals_any("state_source", "Reputation").alias("by_reputation"),
        (F.expr("threat = 0 OR trust > 0.5") | is_approved("console_state")).alias(
            "is_vouched_for"
        ),
    )
    initial_scans = (
        snapshot.table("antibody_instance_groups")
        .filter("group_type = 0")
        .selectExpr("antibody_instance_group_id", "true AS in_first_scan")
    )
    categories = {
        "global_approval": "is_global",
        "global_td": "is_global AND by_directory",
        "global_rep": "is_global AND by_reputation",
        "local_initialization": "is_local AND NOT is_global AND in_first_scan",
        "local_rule": "is_local AND NOT is_global AND in_first_scan IS NULL",
        "local_policy": "is_local AND NOT is_global AND in_first_scan AND is_vouched_for",
        "unapproved": "NOT is_local",
    }
    return (
        join_lookups(
            instances, Lookup(initial_scans, "antibody_instance_group_id"), file_lookup
        )
        .groupBy("host_id")
        .agg(
            F.expr("count(*) AS total_files"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in categories.items()
            ),
        )
    )


def unapproved_event_counts(
    spark: SparkSession, source: Source, *, days: int = 28
) -> DataFrame:
    """Count each host's recent local-disk writes of unapproved files that have been executed.

    Files trusted by reputation or signer are excluded. The rest are what a stricter policy would have blocked.
    """
    snapshot = open_snapshot(spark, source)
    write_events = (
        snapshot.events(Period(snapshot.days_ago(days)))
        .filter(
            is_new_unapproved() & starts_with_any("param1", *WRITE_DISCOVERY_PREFIXES)
        )
        .select("host_id", "antibody_id", "pathname_id")
    )
    paths = snapshot.table("pathnames").select(
        "pathname_id", (~is_network_path("pathname")).alias("is_local")
    )
    file_lookup = files(
        signed_files(snapshot),
        F.expr("first_execution_date IS NOT NULL AS ran_anywhere"),
        (equals_any("state_source", "Reputation") | is_approved("signer_state")).alias(
            "is_vouched_for"
        ),
    )
    executed_files = (
        snapshot.table("antibody_instances")
        .filter(has_mask("local_flags", HAS_RUN_MASK))
        .selectExpr("host_id", "antibody_id", "true AS ran_here")
        .distinct()
    )
    return (
        join_lookups(
            write_events,
            Lookup(paths, "pathname_id"),
            file_lookup,
            Lookup(executed_files, "host_id", "antibody_id"),
        )
        .filter(
            "is_local AND is_vouched_for IS NOT TRUE AND (ran_anywhere OR ran_here)"
        )
        .groupBy("host_id")
        .agg(F.expr("count(*) AS unapproved_events"))
    )


def approval_metrics(
    spark: SparkSession, source: Source, *, days: int = 28
) -> DataFrame:
    """Return the status, approval counts and approval ratios of each live host that has an inventory."""
    snapshot = open_snapshot(spark, source)
    status = host_status(spark, snapshot, live_only=True)
    approved_count = F.expr("global_approval + local_initialization + local_rule")
    return (
        status.join(inventory_counts(spark, snapshot), "host_id")
        .join(unapproved_event_counts(spark, snapshot, days=days), "host_id", "left")
        .selectExpr(
            *status.columns,
            "global_approval",
            "global_td",
            "global_rep",
            "global_approval - global_td - global_rep AS global_other",
            "local_initialization",
            "local_initialization - local_policy AS local_unvalidated",
            "local_policy",
            "local_rule",
            "unapproved",
            "total_files",
            "coalesce(unapproved_events, 0) AS unapproved_events",
        )
        .withColumn(
            "whitelist_ratio", decimal_ratio(approved_count, "total_files", 38, 10)
        )
        .withColumn(
            "global_ratio", decimal_ratio("global_approval", "total_files", 38, 10)
        )
    )


def policy_coverage_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the approval coverage of live hosts by policy and platform, by policy, and for the whole fleet.

    The per-host median and minimum are included because a few very large hosts can dominate the overall ratio.
    """
    snapshot = open_snapshot(spark, source)
    instances = snapshot.table("antibody_instances").select(
        "host_id", "antibody_id", is_locally_approved().alias("is_local")
    )
    host_counts = checkpoint(
        join_lookups(
            instances,
            files(snapshot.table("antibodies"), is_approved().alias("is_global")),
        )
        .groupBy("host_id")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("count_if(is_global) AS global"),
            F.expr(
                "count_if(is_global OR (is_local AND is_global IS NOT NULL)) AS covered"
            ),
        )
        .join(
            get_live_hosts(snapshot).select("host_id", "policy_name", "platform_name"),
            "host_id",
        )
    )
    rollup_rows = host_counts.selectExpr(
        "*",
        "covered / files AS host_coverage",
        "stack(3, 'platform', policy_name, platform_name, 'policy', policy_name, NULL, 'fleet', NULL, NULL)"
        " AS (level, policy, platform)",
    ).withColumn(
        "group",
        F.struct(
            "level", fold("policy").alias("policy"), fold("platform").alias("platform")
        ),
    )
    totals = rollup_rows.groupBy("group").agg(
        F.expr("min(policy) AS policy"),
        F.expr("min(platform) AS platform"),
        F.expr("count(*) AS host_count"),
        F.expr("sum(files) AS total_files"),
        F.expr("sum(global) AS global_files"),
        F.expr("sum(covered) AS covered_files"),
        F.expr("min(host_coverage) AS min_host_coverage"),
    )
    medians = exact_median(
        rollup_rows, "group", "host_coverage", 0.0001, "median_host_coverage"
    )
    return join_aggregates(totals, "group", medians).selectExpr(
        "group.level",
        "policy",
        "platform",
        "host_count",
        "total_files",
        "global_files",
        "covered_files",
        "covered_files / total_files AS coverage",
        "median_host_coverage",
        "min_host_coverage",
    )


def rule_approvals_daily(
    spark: SparkSession, source: Source, *, days: int = 28
) -> DataFrame:
    """Count file approvals by rule, day and approval type."""
    snapshot = open_snapshot(spark, source)
    counts_by_rule_id = (
        snapshot.events(Period.after(snapshot.days_ago(days)))
        .filter(RULE_APPROVAL.test(snapshot))
        .groupBy("subtype", custom_rule_id(), F.expr("date(event_time) AS day"))
        .count()
    )
    enriched = counts_by_rule_id.join(
        build_rule_name_lookup(snapshot).frame, "rule_id", "left"
    ).withColumn("subtype", subtype_text(snapshot))
    counts = collapse(
        enriched, ["subtype", "rule_name", "day"], F.expr("sum(count) AS event_count")
    )
    return counts.select("subtype", "rule_name", "event_count", "day")


def rule_risk_audit(
    spark: SparkSession, source: Source, *, days: int = 28
) -> DataFrame:
    """Return the master rules that recently approved files now rated harmful or banned, with exposed host counts.

    Such rules are too permissive. Compare the counts with ``approved_files`` to see whether the problem is systematic.
    """
    snapshot = open_snapshot(spark, source)
    approvals = (
        snapshot.events(Period.after(snapshot.days_ago(days)))
        .filter(CUSTOM_RULE_APPROVAL.test(snapshot) & F.expr("antibody_id != 0"))
        .select(custom_rule_id(), "antibody_id", "host_id", "event_time")
        .filter("rule_id IS NOT NULL")
    )
    risky_files = snapshot.table("antibodies").filter(
        F.expr("threat > 0") | equals_any("simple_state", "Banned")
    )
    rules = snapshot.table("custom_rules")
    existing_rule_ids = rules.selectExpr("rule_id AS master_rule_id")
    rule_to_master = rules.select("rule_id", "master_rule_id").join(
        existing_rule_ids, "master_rule_id", "left_semi"
    )
    rule_stats = (
        join_lookups(
            approvals,
            files(risky_files, F.expr("true AS is_risky")),
            Lookup(rule_to_master, "rule_id"),
        )
        .groupBy(F.expr("coalesce(master_rule_id, rule_id) AS rule_id"))
        .agg(
            F.expr("count(DISTINCT antibody_id) AS approved_files"),
            F.expr(
                "count(DISTINCT antibody_id) FILTER (WHERE is_risky) AS risky_files"
            ),
            F.expr("count(DISTINCT if(is_risky, host_id, NULL)) AS exposed_hosts"),
            F.expr("max(event_time) FILTER (WHERE is_risky) AS last_risky_approval"),
        )
        .filter("risky_files > 0")
    )
    enriched = rule_stats.join(
        build_rule_name_lookup(snapshot).frame, "rule_id", "left"
    )
    return enriched.select("rule_id", "rule_name", *rule_stats.columns[1:])


def approval_events(
    spark: SparkSession, source: Source, *, days: int = 14
) -> DataFrame:
    """Return recent custom rule approvals with full file details, to verify that the rules work as intended."""
    snapshot = open_snapshot(spark, source)
    events = (
        snapshot.events(Period.after(snapshot.days_ago(days)))
        .filter(CUSTOM_RULE_APPROVAL.test(snapshot))
        .select(
            "event_id",
            "event_time",
            "subtype",
            "username",
            "param3",
            custom_rule_id(),
            *DETAIL_ID_COLUMNS,
        )
    )
    filtered_events = join_lookups(events, build_rule_name_lookup(snapshot)).filter(
        ~_is_trusted_process_approval()
    )
    return with_common_event_columns(
        with_details(filtered_events, snapshot, *build_text_lookups(snapshot)), snapshot
    ).selectExpr(
        "event_id",
        "event_time",
        "day",
        "computer_name",
        "policy",
        "user_name",
        "subtype",
        "rule_name",
        *DETAIL_COLUMNS,
        "coalesce(param3, '') AS command_line",
    )


def _is_trusted_process_approval() -> Column:
    return equals_any("own_rule_name", TRUSTED_PROCESS_RULE).eqNullSafe(True)
