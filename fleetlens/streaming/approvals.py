"""Streaming monitors for approvals and unapproved files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import fold
from fleetlens.operators.frames import union_by_name
from fleetlens.operators.joins import join_lookups
from fleetlens.operators.ordering import top_n_per_group
from fleetlens.plans.rules import custom_rule_id, build_rule_name_lookup
from fleetlens.plans.unapproved import RuleMatcher
from fleetlens.plans.vocabulary import (
    NEW_UNAPPROVED_FILE,
    RULE_APPROVAL,
    is_new_unapproved,
    subtype_text,
)
from fleetlens.sources.snapshot import Snapshot, Source
from fleetlens.storage.batch_tables import AppendTable, UpsertTable
from fleetlens.storage.location import PathLike
from fleetlens.streaming.monitor import (
    AggregateMonitor,
    BatchMonitor,
    deduplicate_stream,
)

# Minimum number of distinct hosts on which an unapproved file must appear to raise an alert.
ALERT_HOST_THRESHOLD = 5

# File IDs are assigned in discovery order, so a batch's IDs mostly fall within a few ranges.
_IDS_PER_PARTITION = 2**16
_NUM_FILE_PARTITIONS = 1024


class RuleApprovals(AggregateMonitor):
    """Maintains daily approval counts by approval subtype and rule."""

    schema = "day date, subtype string, rule_name string, event_count bigint"
    key = ("day", "subtype", "rule_name")

    def aggregate(self, events_df: DataFrame) -> DataFrame:
        approvals_df = events_df.filter(
            RULE_APPROVAL.test(self.snapshot) & F.expr("event_time IS NOT NULL")
        )
        return (
            join_lookups(
                approvals_df.select("event_time", "subtype", custom_rule_id()),
                build_rule_name_lookup(self.snapshot),
            )
            .groupBy(
                F.expr("date(event_time) AS day"),
                fold(subtype_text(self.snapshot)).alias("subtype"),
                fold("rule_name").alias("rule_name"),
            )
            .agg(F.expr("count(*) AS event_count"))
        )


class RuleMatch(BatchMonitor):
    """Appends a row for each new unapproved file with its best matching custom rule, if any."""

    def __init__(self, snapshot: Snapshot, folder: PathLike):
        super().__init__(snapshot, folder)
        self._matcher = RuleMatcher(snapshot)
        self._verdicts = AppendTable(
            self.folder / "verdicts",
            "event_id bigint, host_id bigint, event_time timestamp_ntz, covered boolean,"
            " rule_id bigint, master_rule_id bigint, rule_name string",
        )

    def select(self, events_df: DataFrame) -> DataFrame:
        return events_df.filter(NEW_UNAPPROVED_FILE.test(self.snapshot)).drop(
            "param2", "param3"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        best_matches_df = self._matcher.winners(batch_df, "host_id", "event_time")
        self._verdicts.append(
            batch_id,
            best_matches_df.withColumn("covered", F.expr("rule_id IS NOT NULL")),
        )

    def result(self) -> DataFrame:
        return self._verdicts.read()


class FileSpread(BatchMonitor):
    """Alerts on each unapproved file seen on :data:`ALERT_HOST_THRESHOLD` or more hosts, with the time that was reached.

    Spark's state store deduplicates (file, host) pairs. The table stores only a host count and the earliest
    few occurrences of each file, so row size stays bounded even for a file that is on every host.
    """

    def __init__(self, snapshot: Snapshot, folder: PathLike):
        super().__init__(snapshot, folder)
        self._files = UpsertTable(
            self.folder / "files",
            "antibody_id bigint, host_count bigint, earliest array<struct<event_time timestamp_ntz, host_id bigint>>",
            key=["antibody_id"],
            part=F.expr(
                f"pmod(antibody_id div {_IDS_PER_PARTITION}, {_NUM_FILE_PARTITIONS})"
            ),
        )

    def select(self, events_df: DataFrame) -> DataFrame:
        new_files_df = events_df.filter(
            is_new_unapproved() & F.expr("antibody_id != 0")
        )
        occurrences_df = new_files_df.select(
            "antibody_id", "host_id", "event_time"
        ).dropna()
        new_hosts_df = deduplicate_stream(
            occurrences_df.select("antibody_id", "host_id")
        )
        return union_by_name(
            [occurrences_df, new_hosts_df.selectExpr("antibody_id", "1L AS host_count")]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._files.read(
            matching=batch_df.select("antibody_id").distinct()
        )
        host_counts_df = (
            union_by_name([batch_df, existing_df])
            .groupBy("antibody_id")
            .agg(F.expr("sum(host_count) AS host_count"))
        )
        first_seen_df = (
            union_by_name(
                [
                    batch_df.filter("host_id IS NOT NULL"),
                    existing_df.selectExpr("antibody_id", "inline(earliest)"),
                ]
            )
            .groupBy("antibody_id", "host_id")
            .agg(F.expr("min(event_time) AS event_time"))
        )
        earliest_df = (
            top_n_per_group(
                first_seen_df,
                ["antibody_id"],
                ["event_time", "host_id"],
                ALERT_HOST_THRESHOLD,
                "place",
            )
            .groupBy("antibody_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(event_time, host_id))) AS earliest"
                )
            )
        )
        self._files.upsert(batch_id, host_counts_df.join(earliest_df, "antibody_id"))

    def result(self) -> DataFrame:
        alerts_df = self._files.read().filter(f"host_count >= {ALERT_HOST_THRESHOLD}")
        return alerts_df.selectExpr(
            "antibody_id",
            "host_count",
            "earliest[0].event_time AS first_seen",
            f"earliest[{ALERT_HOST_THRESHOLD - 1}].event_time AS spread_at",
        )


def stream_rule_approvals(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Replay the event log and return daily approval counts by approval subtype and rule."""
    return RuleApprovals.replay(spark, source, output)


def stream_rule_match(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Replay the event log and return each new unapproved file with its best matching custom rule, if any."""
    return RuleMatch.replay(spark, source, output)


def stream_file_spread(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Replay the event log and return alerts for unapproved files that spread to several hosts."""
    return FileSpread.replay(spark, source, output)
