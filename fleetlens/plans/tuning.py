"""Queries that trace the sources of unapproved files to find the highest-impact approvals and rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.paths import (
    directory_depth,
    normalize_directory,
    is_network_path,
)
from fleetlens.functions.text import equals_any, fold, has_text, null_to_empty
from fleetlens.operators.frames import join_aggregates
from fleetlens.operators.itemsets import find_frequent_itemsets
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.operators.ordering import numbered
from fleetlens.operators.trees import explode_directories
from fleetlens.period import Period
from fleetlens.plans.lookups import files
from fleetlens.plans.vocabulary import (
    EXECUTION_BLOCK,
    nullify_zero_id,
    is_locally_approved,
    is_new_unapproved,
)
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot


def publisher_approval_impact(
    spark: SparkSession, source: Source, *, period: Period | None = None
) -> DataFrame:
    """Rank unapproved publishers by the blocks and unapproved instances that approving them would resolve.

    Only open files (those not individually approved or banned) are counted. ``harmful_files`` indicates the
    risk of approving the publisher. Blocks are counted over ``period``, which defaults to the last two weeks.
    """
    snapshot = open_snapshot(spark, source)
    state = null_to_empty("simple_state")
    open_files_df = snapshot.table("antibodies").filter(
        ~equals_any(state, "Approved", "Banned")
    )
    publisher_lookup = files(open_files_df, "publisher_id")
    file_counts_df = open_files_df.groupBy("publisher_id").agg(
        F.expr("count(*) AS open_files"),
        F.expr("count_if(threat > 0) AS harmful_files"),
    )
    instances_df = (
        snapshot.table("antibody_instances")
        .filter(~is_locally_approved())
        .select("host_id", "antibody_id")
    )
    instance_counts_df = (
        join_lookups(instances_df, publisher_lookup, how="inner")
        .groupBy("publisher_id")
        .agg(
            F.expr("count(*) AS unapproved_instances"),
            F.expr("count(DISTINCT host_id) AS host_count"),
        )
    )
    block_counts_df = (
        snapshot.events(period or Period.ending(snapshot.as_of, days=14))
        .filter(EXECUTION_BLOCK.test(snapshot))
        .groupBy("antibody_id")
        .count()
        .join(publisher_lookup.frame, "antibody_id")
        .groupBy("publisher_id")
        .agg(F.expr("sum(count) AS block_count"))
    )
    unapproved_publishers_df = snapshot.table("publishers").filter(
        ~equals_any(state, "Approved")
    )
    publisher_names_df = unapproved_publishers_df.select(
        "publisher_id", "publisher_name"
    )
    impact_df = join_aggregates(
        publisher_names_df,
        "publisher_id",
        file_counts_df,
        instance_counts_df,
        block_counts_df,
    ).fillna(0)
    ranked_df = numbered(
        impact_df,
        [F.desc("block_count"), F.desc("unapproved_instances"), "publisher_id"],
        "impact_rank",
    )
    return ranked_df.withColumn("impact_rank", F.expr("int(impact_rank)"))


def build_process_name_lookup(snapshot: Snapshot) -> Lookup:
    """Build a lookup that adds the case-folded ``process_name``, excluding blank names."""
    filenames_df = snapshot.table("filenames").filter(has_text("filename_ci"))
    lookup_df = filenames_df.select(
        F.expr("filename_id AS process_filename_id"),
        fold("filename_ci").alias("process_name"),
    )
    return Lookup(lookup_df, "process_filename_id")


def build_harmful_file_lookup(snapshot: Snapshot) -> Lookup:
    """Build a lookup that adds ``is_harmful`` for files that the reputation service rates as a threat."""
    return files(
        snapshot.table("antibodies").filter("threat > 0 AND antibody_id != 0"),
        F.expr("true AS is_harmful"),
    )


def rule_suggestions(
    spark: SparkSession,
    source: Source,
    *,
    period: Period | None = None,
    min_hosts: int = 3
) -> DataFrame:
    """Find processes that write unapproved files to the same local directory pattern on at least ``min_hosts`` hosts.

    Each row is a candidate for a custom rule. The period defaults to the last four weeks.
    """
    snapshot = open_snapshot(spark, source)
    write_events_df = (
        snapshot.events(period or Period.ending(snapshot.as_of, days=28))
        .filter(is_new_unapproved())
        .select("host_id", "antibody_id", "pathname_id", "process_filename_id")
    )
    directories_df = (
        snapshot.table("pathnames")
        .filter(has_text("pathname_ci") & ~is_network_path("pathname_ci"))
        .select(
            "pathname_id", normalize_directory("pathname_ci").alias("directory_pattern")
        )
    )
    return (
        join_lookups(
            write_events_df,
            build_harmful_file_lookup(snapshot),
            build_process_name_lookup(snapshot),
            Lookup(directories_df, "pathname_id"),
        )
        .dropna(subset=["process_name", "directory_pattern"])
        .groupBy("process_name", "directory_pattern")
        .agg(
            F.expr("count(DISTINCT host_id) AS host_count"),
            F.expr("count(*) AS event_count"),
            F.count_distinct(nullify_zero_id()).alias("file_count"),
            F.expr(
                "count(DISTINCT if(is_harmful, antibody_id, NULL)) AS harmful_files"
            ),
        )
        .filter(F.col("host_count") >= min_hosts)
    )


def directory_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up inventory counts along the directory tree to show where unapproved files are concentrated.

    Instances are pre-aggregated by path before each path is exploded into its ancestor directories.
    """
    snapshot = open_snapshot(spark, source)
    is_unapproved = ~is_locally_approved()
    path_counts_df = (
        snapshot.table("antibody_instances")
        .groupBy(
            "pathname_id",
            F.when(is_unapproved, F.col("host_id")).alias("unapproved_host"),
        )
        .agg(
            F.expr("count(*) AS instances"),
            F.count_if(is_unapproved).alias("unapproved"),
        )
    )
    lowercase_paths_df = snapshot.table("pathnames").select(
        "pathname_id", F.lower("pathname_ci").alias("path")
    )
    return (
        explode_directories(
            join_lookups(
                path_counts_df, Lookup(lowercase_paths_df, "pathname_id"), how="inner"
            ),
            "path",
            "directory",
        )
        .groupBy("directory")
        .agg(
            directory_depth("directory").alias("depth"),
            F.expr("sum(instances) AS instance_count"),
            F.expr("sum(unapproved) AS unapproved_count"),
            F.expr("count(DISTINCT unapproved_host) AS unapproved_hosts"),
        )
    )


def approx_noisy_processes(
    spark: SparkSession, source: Source, *, min_percent: float = 1
) -> DataFrame:
    """Return the processes that each write at least ``min_percent`` percent of all new unapproved files.

    A heavy-hitter sketch would require joining every event to its process name first. Aggregating by name ID
    avoids that join, so it is cheaper even though the counts are exact.
    """
    snapshot = open_snapshot(spark, source)
    counts_df = (
        snapshot.events()
        .filter(is_new_unapproved())
        .groupBy("process_filename_id")
        .count()
        .join(build_process_name_lookup(snapshot).frame, "process_filename_id")
        .groupBy("process_name")
        .agg(F.expr("sum(count) AS estimated_events"))
    )
    with_total_df = counts_df.withColumn(
        "total_events", counts_df.agg(F.sum("estimated_events")).scalar()
    )
    return with_total_df.filter(
        F.col("estimated_events") * 100 >= F.col("total_events") * min_percent
    )


def product_bundles(
    spark: SparkSession,
    source: Source,
    *,
    min_support: float = 0.01,
    min_hosts: int = 3
) -> DataFrame:
    """Find pairs and triples of unapproved products that co-occur on many hosts and can be reviewed together.

    A ``lift`` well above 1 means the products are associated, rather than just individually common.
    """
    snapshot = open_snapshot(spark, source)
    instances_df = (
        snapshot.table("antibody_instances")
        .filter(~is_locally_approved() & F.expr("host_id IS NOT NULL"))
        .selectExpr("host_id AS basket", "antibody_id")
    )
    product_lookup = files(
        snapshot.table("antibodies").filter(has_text("product_name")),
        fold("product_name").alias("item"),
    )
    return find_frequent_itemsets(
        join_lookups(instances_df, product_lookup, how="inner"),
        min_support,
        min_hosts,
        max_size=3,
    ).selectExpr(
        "items[0] AS product_1",
        "items[1] AS product_2",
        "get(items, 2) AS product_3",
        "baskets AS host_count",
        "support",
        "lift",
    )
