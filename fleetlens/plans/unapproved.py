"""Queries that match new unapproved files against custom rules."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.paths import full_path, is_network_path
from fleetlens.functions.patterns import like_to_glob
from fleetlens.functions.text import (
    ends_with_any,
    equals_any,
    fold,
    has_text,
    replace_tabs_and_newlines,
    null_to_empty,
    starts_with_any,
)
from fleetlens.operators.chunks import WindowBisector, enforce_row_cap
from fleetlens.operators.joins import (
    Lookup,
    combine_lookups,
    join_lookups,
    prune_lookup,
)
from fleetlens.operators.pattern_index import PatternIndex
from fleetlens.period import Period
from fleetlens.plans.details import (
    DETAIL_COLUMNS,
    DETAIL_ID_COLUMNS,
    ROW_KEY,
    build_text_lookups,
    with_details,
    with_common_event_columns,
)
from fleetlens.plans.enforcement import location_cause
from fleetlens.plans.lookups import build_host_lookup, names, build_path_lookup
from fleetlens.plans.rules import (
    ALL_POLICIES,
    PATTERN_COLUMNS,
    compiled_rule_patterns,
    effective_rules,
)
from fleetlens.plans.vocabulary import NEW_UNAPPROVED_FILE
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot
from fleetlens.storage.scratch import materialize

DEFAULT_PERIOD_DAYS = 7

# Maximum number of candidates per export file.
DEFAULT_ROW_CAP = 300_000

# File types that do not warrant a custom rule.
IGNORED_EXTENSIONS = (".jar", ".class", ".mui")

# Prefixes of param1 indicating that the agent discovered an existing file, so there is no writing process.
PASSIVE_DISCOVERY_PREFIXES = (
    "DiscoveredBy[IntegrityChe",
    "DiscoveredBy[ProcessStart",
    "DiscoveredBy[LoadedImageC",
    "DiscoveredBy[AnalysisType",
)

_PARAM_COLUMNS = ("param1", "param2", "param3")

_RULE_MATCH_COLUMNS = (
    "event_id",
    "path",
    "name",
    "process_path",
    "process_name",
    "platform_code",
    "username",
    "policy_name",
)

VENDOR_COLUMNS = (
    "publisher",
    "company",
    "product",
    "program_name",
    "root_publisher",
    "root_company",
    "root_product",
)


class CandidateTables(NamedTuple):
    """Two materialized tables that share a row key, split to keep long strings out of the name lookup joins.

    ``logged`` holds the IDs and parameters of all newly written files. ``named`` holds the subset that are
    candidates, with their ``event_time`` and the columns used for rule matching.
    """

    logged: DataFrame
    named: DataFrame


def get_default_period(snapshot: Snapshot) -> Period:
    """Return the week ending at the snapshot time."""
    return Period.ending(snapshot.as_of, DEFAULT_PERIOD_DAYS)


def select_candidates(
    events_df: DataFrame,
    snapshot: Snapshot,
    columns: Sequence[str],
    lookups: Sequence[Lookup],
) -> DataFrame:
    """Select the new unapproved files eligible for a rule, with ``columns`` and the columns added by ``lookups``.

    One of the lookups must add the file's ``name``.
    """
    return _exclude_ignored_extensions(
        _filter_newly_written(events_df, snapshot), columns, lookups
    )


def _filter_newly_written(events_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    return events_df.filter(
        NEW_UNAPPROVED_FILE.test(snapshot)
        & ~starts_with_any("param1", *PASSIVE_DISCOVERY_PREFIXES)
    )


def _exclude_ignored_extensions(
    write_events_df: DataFrame, columns: Sequence[str], lookups: Sequence[Lookup]
) -> DataFrame:
    join_keys = [key for lookup in lookups for key in lookup.keys]
    joined_df = join_lookups(
        write_events_df.selectExpr(*dict.fromkeys(["event_id", *columns, *join_keys])),
        *lookups,
    )
    return joined_df.filter(~ends_with_any("name", *IGNORED_EXTENSIONS))


def unapproved_candidates(
    spark: SparkSession,
    source: Source,
    *,
    period: Period | None = None,
    row_cap: int | None = None,
) -> DataFrame:
    """Return the period's new unapproved files that are eligible for a rule, with their discovery method.

    The period defaults to the last week. If ``row_cap`` is set, exceeding it raises an error.
    """
    snapshot = open_snapshot(spark, source)
    events_df = snapshot.events(period or get_default_period(snapshot))
    candidates_df = select_candidates(
        events_df, snapshot, ["event_time", "host_id", "param1"], [names(snapshot)]
    ).select(
        "event_id",
        "event_time",
        "host_id",
        F.expr("name AS file_name"),
        _extract_discovery_method().alias("discovered_by"),
    )
    return candidates_df if row_cap is None else enforce_row_cap(candidates_df, row_cap)


def _extract_discovery_method() -> Column:
    """``Kernel:Write`` out of ``DiscoveredBy[Kernel:Write] FileCreated[...]``; empty if param1 is cut short."""
    bracketed_method = F.regexp_extract(
        "param1", r"(?is)\ADiscoveredBy(.*?)FileCreated", 1
    )
    return F.regexp_extract(bracketed_method, r"(?s)\A.(.*)..\z", 1)


def time_chunk_plan(
    spark: SparkSession,
    source: Source,
    *,
    period: Period | None = None,
    row_caps: Sequence[int] = (DEFAULT_ROW_CAP, 1000, 20),
) -> DataFrame:
    """Return the time windows that each row cap would split a candidate export into, to help choose a cap."""
    snapshot = open_snapshot(spark, source)
    bisector = WindowBisector(period or get_default_period(snapshot))
    candidates_df = unapproved_candidates(spark, snapshot, period=bisector.period)
    return bisector.plan(candidates_df, "event_time", *row_caps).selectExpr(
        "row_cap",
        "chunk_start",
        "chunk_end",
        "depth",
        "row_count AS candidate_count",
        "fits",
    )


class RuleMatcher:
    """Matches events against the effective permissive rules, which are compiled once and reused."""

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot
        tiebreak_columns = (
            "process_pattern",
            "path_pattern",
            "rule_name",
            "user_pattern",
            "policy",
        )
        self._index = PatternIndex(
            compiled_rule_patterns(snapshot.spark, snapshot),
            fields={
                "path_pattern": F.concat(
                    null_to_empty("path"), F.lit("\\"), null_to_empty("name")
                ),
                "process_pattern": full_path(
                    "process_path", "process_name", "platform_code"
                ),
                "user_pattern": null_to_empty("username"),
            },
            precedence=[
                "rule_rank",
                *map(fold, tiebreak_columns),
                "date_modified",
                "rule_id",
                "entry_no",
                "variant",
            ],
        )
        self._policy_applies = equals_any("policy", ALL_POLICIES) | (
            fold("policy") == fold("policy_name")
        )

    def winners(self, events_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return each candidate's ``event_id``, best matching pattern (if any) and extra ID or timestamp columns."""
        candidates_df = select_candidates_with_names(
            events_df, self._snapshot, extra_columns
        )
        return self._index.best_match(
            candidates_df, self._policy_applies, ["event_id", *extra_columns]
        )

    def with_best_pattern(self, candidates_df: DataFrame) -> DataFrame:
        """Add the best matching pattern, if any, to the output of :func:`select_candidates_with_names`.

        The input is read twice, so it should be materialized.
        """
        best_matches_df = self._index.best_match(
            candidates_df.select(*_RULE_MATCH_COLUMNS),
            self._policy_applies,
            ["event_id"],
        )
        return candidates_df.join(
            best_matches_df.filter("rule_id IS NOT NULL"), "event_id", "left"
        )

    def matches(self, events_df: DataFrame) -> DataFrame:
        """Return every matching (candidate, pattern) pair. The lowest ``precedence`` is the best match."""
        return self._index.matches(
            select_candidates_with_names(events_df, self._snapshot),
            self._policy_applies,
        )


def select_candidates_with_names(
    events_df: DataFrame,
    snapshot: Snapshot,
    columns: Sequence[str] = (),
    lookups: Sequence[Lookup] = (),
) -> DataFrame:
    """Select candidates with the columns used for rule matching, plus ``columns`` and those added by ``lookups``."""
    return select_candidates(
        events_df,
        snapshot,
        ["username", *columns],
        [*lookups, *build_text_lookups(snapshot)],
    )


def best_rule_match(
    spark: SparkSession, source: Source, *, period: Period | None = None
) -> DataFrame:
    """Return the best-ranked rule that matches each candidate on path, process, user and policy."""
    snapshot = open_snapshot(spark, source)
    events_df = snapshot.events(period or get_default_period(snapshot))
    return (
        RuleMatcher(snapshot)
        .winners(events_df)
        .selectExpr("event_id", *PATTERN_COLUMNS)
    )


def rule_shadowing(
    spark: SparkSession, source: Source, *, period: Period | None = None
) -> DataFrame:
    """Classify master rules as deciding (best match for an event), shadowed (always outranked) or idle (no matches)."""
    snapshot = open_snapshot(spark, source)
    event_matches_df = (
        RuleMatcher(snapshot)
        .matches(snapshot.events(period or get_default_period(snapshot)))
        .groupBy("event_id")
        .agg(
            F.expr("min_by(master_rule_id, precedence) AS winner"),
            F.expr("collect_set(master_rule_id) AS rivals"),
        )
    )
    rule_stats_df = (
        event_matches_df.selectExpr("explode(rivals) AS master_rule_id", "winner")
        .groupBy("master_rule_id", "winner")
        .count()
        .groupBy("master_rule_id")
        .agg(
            F.expr("sum(count) AS matched"),
            F.expr("sum(count) FILTER (WHERE winner = master_rule_id) AS won"),
            F.expr(
                "min_by(winner, struct(-count, winner)) FILTER (WHERE winner != master_rule_id) AS beaten_by"
            ),
        )
    )
    master_rules_df = _get_effective_master_rules(snapshot)
    return master_rules_df.join(rule_stats_df, "master_rule_id", "left").selectExpr(
        "master_rule_id",
        "rule_name",
        "coalesce(matched, 0) AS matched_events",
        "coalesce(won, 0) AS won_events",
        "CASE WHEN won > 0 THEN 'deciding' WHEN matched > 0 THEN 'shadowed' ELSE 'idle' END AS verdict",
        "beaten_by",
    )


def rule_removal_impact(
    spark: SparkSession, source: Source, *, period: Period | None = None
) -> DataFrame:
    """For each master rule, count the events that only it matches and the hosts they occur on.

    A rule with no such events can be removed without losing coverage, even if it is often the best match. This
    only holds when removing one rule at a time, since two rules may each be the other's only fallback.
    """
    snapshot = open_snapshot(spark, source)
    exclusive_counts_df = (
        RuleMatcher(snapshot)
        .matches(snapshot.events(period or get_default_period(snapshot)))
        .groupBy("event_id", "host_id")
        .agg(
            F.expr("min(master_rule_id) AS master_rule_id"),
            F.expr("max(master_rule_id) AS other_id"),
        )
        .filter("master_rule_id = other_id")
        .groupBy("master_rule_id")
        .agg(
            F.expr("count(*) AS uncovered_events"),
            F.expr("count(DISTINCT host_id) AS affected_hosts"),
        )
    )
    return (
        _get_effective_master_rules(snapshot)
        .join(exclusive_counts_df, "master_rule_id", "left")
        .fillna(0)
    )


def _get_effective_master_rules(snapshot: Snapshot) -> DataFrame:
    return (
        effective_rules(snapshot.spark, snapshot)
        .select("master_rule_id", "rule_name")
        .distinct()
    )


def unapproved_files(
    spark: SparkSession, source: Source, *, period: Period | None = None
) -> DataFrame:
    """Return the candidates with all detail columns, labelled with the matching rule or else the likely cause.

    Files that match a rule are excluded if they are on a network share or have no known path.
    """
    snapshot = open_snapshot(spark, source)
    return enrich_candidates(
        materialize_candidates(snapshot, period or get_default_period(snapshot)),
        snapshot,
    )


def materialize_candidates(snapshot: Snapshot, period: Period) -> CandidateTables:
    """Materialize the period's candidates and their resolved names so they are computed only once."""
    columns = (
        "event_id",
        "event_time",
        "username",
        "subtype",
        *_PARAM_COLUMNS,
        *DETAIL_ID_COLUMNS,
    )
    write_events_df = _filter_newly_written(snapshot.events(period), snapshot)
    logged_df = materialize(
        write_events_df.selectExpr("monotonically_increasing_id() AS row_no", *columns)
    )
    host_lookup = prune_lookup(
        logged_df,
        build_host_lookup(snapshot, "hostname", "policy_name", "platform_code"),
    )
    process_lookups = combine_lookups(
        logged_df, names(snapshot, "process_"), build_path_lookup(snapshot, "process_")
    )
    lookups = [
        names(snapshot),
        host_lookup,
        *process_lookups,
        build_path_lookup(snapshot),
    ]
    named_df = _exclude_ignored_extensions(
        logged_df, [*ROW_KEY, "event_time", "username"], lookups
    )
    return CandidateTables(
        logged_df,
        materialize(
            named_df.select(*ROW_KEY, "event_time", "hostname", *_RULE_MATCH_COLUMNS)
        ),
    )


def enrich_candidates(candidates: CandidateTables, snapshot: Snapshot) -> DataFrame:
    """Build the rows of :func:`unapproved_files` from the output of :func:`materialize_candidates`.

    Names, parameters, rule matches and details are computed separately, and each is shuffled only once to combine them.
    """
    logged_df, named_df = candidates
    rule_matches_df = (
        RuleMatcher(snapshot).with_best_pattern(named_df).filter("rule_id IS NOT NULL")
    )
    extra_dfs = [
        named_df.withColumn("is_candidate", F.lit(True)),
        logged_df.select(*ROW_KEY, "subtype", *_PARAM_COLUMNS),
        rule_matches_df.select(*ROW_KEY, *PATTERN_COLUMNS),
    ]
    rule_columns = {
        "custom_rule_name": null_to_empty("rule_name"),
        "custom_rule_process": null_to_empty(like_to_glob("process_pattern")),
        "custom_rule_path": null_to_empty(like_to_glob("path_pattern")),
        "custom_rule_user": null_to_empty(like_to_glob("user_pattern")),
        "custom_rule_policies": null_to_empty("policy"),
        "custom_rule_last_modified": F.col("date_modified"),
    }
    # For this report, the report tool derives its labels from the process name, not the process path.
    cause = F.coalesce(
        F.expr("'Rule: ' || rule_name"),
        location_cause("path", "process_name"),
        F.lit("Unapproved"),
    )
    labelled_df = (
        with_details(
            logged_df.select("row_no", *DETAIL_ID_COLUMNS), snapshot, apart=extra_dfs
        )
        .filter("is_candidate")
        .withColumns(
            {
                **rule_columns,
                "rule_name": cause,
                "discovered_by": _extract_discovery_method(),
            }
        )
        .filter(~has_text("custom_rule_name") | ~is_network_path("path"))
        .drop(*(name for name in PATTERN_COLUMNS if name != "rule_name"))
    )
    return (
        with_common_event_columns(labelled_df, snapshot)
        .withColumns(
            {name: replace_tabs_and_newlines(name, " ") for name in VENDOR_COLUMNS}
        )
        .fillna("", list(_PARAM_COLUMNS))
        .selectExpr(
            "event_id",
            "event_time",
            "day",
            "computer_name",
            "policy",
            "user_name",
            "subtype",
            "rule_name",
            "discovered_by",
            *DETAIL_COLUMNS,
            *_PARAM_COLUMNS,
            *rule_columns,
        )
    )
