"""File lineage: graph analysis of the writer and installer relationships in the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.graph import (
    connected_components,
    find_nearest_seeds,
    page_rank,
)
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.plans.lookups import is_installer
from fleetlens.plans.vocabulary import is_approved, is_new_unapproved
from fleetlens.sources.snapshot import Source, open_snapshot
from fleetlens.storage.scratch import materialize


def _build_edges(events: DataFrame, src: str, dst: str) -> DataFrame:
    return events.selectExpr(f"{src} AS src", f"{dst} AS dst").filter(
        "src != 0 AND dst != 0 AND src != dst"
    )


def installer_trust_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Find every catalogued file that would transitively inherit trust from an approved installer through writes.

    ``seed_id`` is the nearest such installer and ``hops`` is the shortest path length.
    """
    snapshot = open_snapshot(spark, source)
    catalogue = snapshot.table("antibodies")
    write_edges = _build_edges(
        snapshot.events().filter(is_new_unapproved()),
        "process_antibody_id",
        "antibody_id",
    ).distinct()
    endpoint_lookups = (
        Lookup(catalogue.selectExpr(f"antibody_id AS {endpoint}"), endpoint)
        for endpoint in ("src", "dst")
    )
    seeds = catalogue.filter(is_approved() & is_installer(snapshot)).selectExpr(
        "antibody_id AS node"
    )
    return find_nearest_seeds(
        join_lookups(write_edges, *endpoint_lookups, how="left_semi"), seeds
    ).toDF("antibody_id", "hops", "seed_id")


def installer_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group files into families (connected components of the file-installer graph) that can be approved together.

    ``family_id`` is the lowest file id in the component.
    """
    snapshot = open_snapshot(spark, source)
    components = connected_components(
        _build_edges(snapshot.events(), "antibody_id", "root_antibody_id")
    )
    approval_states = snapshot.table("antibodies").select(
        F.expr("antibody_id AS node"), is_approved().alias("is_approved")
    )
    members = materialize(components.join(approval_states, "node", "left"))
    families = members.groupBy("component").agg(
        F.expr("min(node) AS family_id"),
        F.expr("count(*) AS family_size"),
        F.expr("count_if(is_approved) AS approved_files"),
    )
    return join_lookups(members, Lookup(families, "component")).selectExpr(
        "node AS antibody_id", "family_id", "family_size", "approved_files"
    )


def writer_influence(
    spark: SparkSession, source: Source, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank the programs that write new unapproved files by PageRank, with edges from each file to its writers.

    A program ranks high if it writes many files, or writes other programs that do.
    """
    events = open_snapshot(spark, source).events().filter(is_new_unapproved())
    ranks = page_rank(
        _build_edges(events, "antibody_id", "process_antibody_id"), iterations, damping
    )
    return ranks.toDF("antibody_id", "files_written", "influence")
