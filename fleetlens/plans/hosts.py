"""Host reports: status, duplicate registrations and inventory similarity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import has_mask
from fleetlens.functions.text import fold, has_text
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.operators.similarity import find_similar_sets
from fleetlens.plans.vocabulary import RESYNC_MASK
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot


def get_live_hosts(snapshot: Snapshot) -> DataFrame:
    """Return the hosts that have not been deleted."""
    return snapshot.table("hostmain").filter("deleted = 0")


def get_inventory_sizes(snapshot: Snapshot) -> DataFrame:
    """Count file instances per host as ``instance_rows``. Hosts without instances are omitted."""
    return (
        snapshot.table("antibody_instances")
        .groupBy("host_id")
        .agg(F.expr("count(*) AS instance_rows"))
    )


def initialization_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the time of each host's initial disk scan. All files found by that scan are approved on the host."""
    instance_groups = open_snapshot(spark, source).table("antibody_instance_groups")
    initial_scans = instance_groups.filter(
        "antibody_id = 0 AND coalesce(group_type, 0) = 0"
    )
    return initial_scans.groupBy("host_id").agg(
        F.expr("min(date_created) AS initialized")
    )


def host_status(
    spark: SparkSession, source: Source, *, live_only: bool = False
) -> DataFrame:
    """Return each host's agent version, initial scan time, file sync progress and configuration status."""
    snapshot = open_snapshot(spark, source)
    hosts = get_live_hosts(snapshot) if live_only else snapshot.table("hostmain")
    version = F.expr(
        "concat(version_major, '.', version_minor, '.', version_point, '.', version_build,"
        " if(version_debug = 1, 'DEBUG', ''))"
    )
    return hosts.join(initialization_dates(spark, snapshot), "host_id", "left").select(
        "host_id",
        F.expr("display_hostname AS computer_name"),
        "connected",
        version.alias("agent_version"),
        F.expr("last_poll_date AS last_polled"),
        "initialized",
        F.expr("coalesce(platform_name, 'Unknown') AS platform"),
        F.expr("policy_name AS policy"),
        _sync_percent().alias("sync_percent"),
        snapshot.label(
            "policy_status", F.expr("concat(synch_flags, ':', debug_flags)")
        ).alias("config_status"),
    )


def _sync_percent() -> Column:
    """Compute the percentage of a host's cached files that are no longer queued for sync, or 0 during a resync."""
    is_resyncing = has_mask("synch_flags", RESYNC_MASK) | has_mask(
        "refresh_flags", RESYNC_MASK
    )
    return (
        F.when(
            is_resyncing
            | F.expr("ab_cache_size < ab_queue_size OR ab_cache_size <= 0"),
            0,
        )
        .when(F.expr("ab_queue_size <= 0"), 100)
        .otherwise(
            F.expr(
                "100 - (100 * ab_queue_size + ab_cache_size div 2) div ab_cache_size"
            )
        )
    )


def duplicate_hosts(spark: SparkSession, source: Source) -> DataFrame:
    """Find live hosts with duplicate hostnames, e.g. after re-imaging, along with each record's inventory size.

    The record with the latest poll date is the current one; the others inflate counts and can be deleted.
    """
    snapshot = open_snapshot(spark, source)
    named_hosts = (
        get_live_hosts(snapshot)
        .filter(has_text("hostname"))
        .select("host_id", "hostname", "last_poll_date", fold("hostname").alias("name"))
    )
    duplicate_names = (
        named_hosts.groupBy("name")
        .agg(
            F.expr("count(*) AS registrations"),
            F.expr("max(struct(last_poll_date, host_id)).host_id AS current_host_id"),
        )
        .filter("registrations > 1")
    )
    return (
        join_lookups(named_hosts, Lookup(duplicate_names, "name"), how="inner")
        .join(get_inventory_sizes(snapshot), "host_id", "left")
        .selectExpr(
            "host_id",
            "hostname",
            "registrations",
            "current_host_id",
            "host_id = current_host_id AS is_current",
            "coalesce(instance_rows, 0) AS instance_rows",
        )
    )


def similar_host_inventories(
    spark: SparkSession, source: Source, *, threshold: float = 0.6
) -> DataFrame:
    """Find all pairs of hosts with similar inventories, such as clones of one image, which can share approvals.

    Pairs are scored by the Jaccard similarity of their file sets. The search is exact, with no false negatives.
    """
    instances = open_snapshot(spark, source).table("antibody_instances")
    host_files = instances.filter(
        "host_id IS NOT NULL AND antibody_id != 0"
    ).selectExpr("host_id AS owner", "antibody_id AS item")
    return find_similar_sets(host_files, threshold).toDF(
        "host_a", "host_b", "shared_files", "similarity"
    )
