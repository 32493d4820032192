"""Synthesize new custom rules from the unapproved files that no existing rule covers."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.paths import directory_depth, full_path, normalize_directory
from fleetlens.functions.text import has_text
from fleetlens.functions.times import timestamp_literal
from fleetlens.operators.frames import union_by_name
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.operators.ordering import numbered, aggregate_preceding_rows
from fleetlens.operators.trees import explode_directories
from fleetlens.period import Period
from fleetlens.plans.tuning import build_harmful_file_lookup
from fleetlens.plans.unapproved import RuleMatcher, select_candidates_with_names
from fleetlens.plans.vocabulary import nullify_zero_id
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot
from fleetlens.storage.scratch import materialize

log = logging.getLogger(__name__)

_RULE_KEY = ("process", "directory")
_ANY_PROCESS = "*"
_RULES_PER_CHUNK = 2**16

# Directories that unprivileged users can write to.
_USER_WRITABLE_PREFIXES = (
    "c:\\users\\",
    "c:\\documents and settings\\",
    "c:\\programdata\\",
    "c:\\windows\\temp",
)

# Directories that Windows protects, excluding those above. The snapshot has no permission data for any others.
_PROTECTED_PREFIXES = (
    "c:\\windows\\",
    "c:\\program files\\",
    "c:\\program files (x86)\\",
)

# Minimum number of literal segments in a rule's directory. An any-process rule must name at least a vendor.
_MIN_DEPTH_ANY_PROCESS = 3
_MIN_DEPTH_ONE_PROCESS = 2


def rule_set_synthesis(
    spark: SparkSession,
    source: Source,
    *,
    days: int = 28,
    held_out_days: int = 7,
    target_coverage: float = 0.8,
    max_harmful_share: float = 0.05,
    min_hosts: int = 3,
) -> DataFrame:
    """Propose the fewest directory and process rules that would cover ``target_coverage`` of the uncovered files.

    If the safe rules cannot reach the target, all of them are returned and a warning is logged. A rule is safe if it
    applies on at least ``min_hosts`` hosts, at most ``max_harmful_share`` of its files are harmful, and its directory
    and process path are not both known to be user-writable, which would let users get anything approved by renaming
    a program. Other drives, shares and directories may also be writable, so ``check_permissions`` is set unless the
    rule's directory or process is in a Windows-protected location. Verify permissions before adopting such a rule.

    Any-process rules are evaluated first, then per-process rules on the remaining events. When safe directories are
    nested, only the outermost is kept. Each event therefore belongs to one rule, and the largest rules can be
    selected in a single pass instead of by a greedy search.

    The last ``held_out_days`` are excluded from training, and the ``held_out`` columns report how the rules would
    have performed on them. Both coverage columns are cumulative shares of all uncovered events. The denominator
    includes ``ineligible_events``: those without a path on a Windows drive or share, which no rule can match.
    """
    writes = materialize(
        _get_uncovered_writes(open_snapshot(spark, source), days, held_out_days)
    )
    is_eligible = F.col("folder").rlike(r"\A(?:[a-z]:|\\)\\").eqNullSafe(True)
    sums = (
        F.sum(column)
        for column in ("learnt", "held_out", F.when(~is_eligible, F.col("learnt")))
    )
    train_count, held_out_count, ineligible_count = writes.agg(
        *map(F.zeroifnull, sums)
    ).first()
    folder = F.concat("directory", F.lit("\\"))
    process = F.col("process")
    is_safe = (
        (F.col("host_count") >= min_hosts)
        & (F.col("harmful_files") <= max_harmful_share * F.col("file_count"))
        & ~(_is_user_writable(folder) & _is_user_writable(process))
    )

    def find_safe_rules(df: DataFrame, min_depth: int) -> DataFrame:
        return materialize(
            _drop_nested_rules(
                materialize(_compute_rule_coverage(df, min_depth).filter(is_safe))
            )
        )

    eligible_writes = writes.filter(is_eligible)
    folder_rules = find_safe_rules(
        eligible_writes.withColumn("process", F.lit(_ANY_PROCESS)),
        _MIN_DEPTH_ANY_PROCESS,
    )
    process_rules = find_safe_rules(
        _exclude_covered_writes(eligible_writes, folder_rules).filter(
            has_text("process")
        ),
        _MIN_DEPTH_ONE_PROCESS,
    )
    rules = numbered(
        union_by_name([folder_rules, process_rules]),
        [F.desc("covered_events"), *_RULE_KEY],
        "rule_no",
    )
    if (
        covered_count := rules.agg(F.zeroifnull(F.sum("covered_events"))).first()[0]
    ) < target_coverage * train_count:
        log.warning(
            "Safe rules cover only %d of %d events, of which %d are ineligible",
            covered_count,
            train_count,
            ineligible_count,
        )

    rule_counts = rules.withColumns(
        {"before": F.col("covered_events"), "held_out_before": F.col("held_out_events")}
    )
    chunk_id = F.expr(f"rule_no div {_RULES_PER_CHUNK}")
    return (
        aggregate_preceding_rows(
            rule_counts, [], ["rule_no"], chunk_id, before=F.sum, held_out_before=F.sum
        )
        .fillna(0, ["before", "held_out_before"])
        .filter(F.col("before") < target_coverage * train_count)
        .select(
            F.col("rule_no").cast("int"),
            F.concat(_escape_glob("directory"), F.lit("\\*")).alias("path_pattern"),
            _escape_glob("process").alias("procname"),
            *folder_rules.columns[len(_RULE_KEY) :],
            (F.expr("before + covered_events") / (train_count or 1)).alias("coverage"),
            (F.expr("held_out_before + held_out_events") / (held_out_count or 1)).alias(
                "held_out_coverage"
            ),
            F.lit(ineligible_count).cast("bigint").alias("ineligible_events"),
            (~_is_protected(folder) & ~_is_protected(process)).alias(
                "check_permissions"
            ),
        )
    )


def _get_uncovered_writes(
    snapshot: Snapshot, days: int, held_out_days: int
) -> DataFrame:
    events = snapshot.events(Period.ending(snapshot.as_of, days))
    candidates = materialize(
        select_candidates_with_names(
            events, snapshot, ["event_time"], [build_harmful_file_lookup(snapshot)]
        )
    )
    is_held_out = F.col("event_time") >= timestamp_literal(
        snapshot.days_ago(held_out_days)
    )
    # A rule can target a process only if the agent reported its full path.
    process_suffix = F.concat(F.lit("\\"), "process_name")
    has_windows_path = full_path(
        "process_path", "process_name", "platform_code"
    ).endswith(process_suffix)
    process = F.concat(normalize_directory("process_path"), F.lower(process_suffix))
    return (
        RuleMatcher(snapshot)
        .with_best_pattern(candidates)
        .filter("rule_id IS NULL")
        .groupBy(
            F.when(has_windows_path & has_text("process_path"), process).alias(
                "process"
            ),
            normalize_directory("path").alias("folder"),
            "host_id",
            nullify_zero_id().alias("file"),
            "is_harmful",
        )
        .agg(
            F.count_if(~is_held_out).alias("learnt"),
            F.count_if(is_held_out).alias("held_out"),
        )
    )


def _is_user_writable(pattern: Column) -> Column:
    """Return whether a path starting with this pattern could be in a user-writable location."""
    literal_prefix = F.substring_index(pattern, "*", 1)
    return F.exists(
        F.lit(list(_USER_WRITABLE_PREFIXES)),
        lambda prefix: literal_prefix.startswith(prefix)
        | prefix.startswith(literal_prefix),
    )


def _is_protected(pattern: Column) -> Column:
    """Return whether every path starting with this pattern is in a protected location."""
    return F.exists(
        F.lit(list(_PROTECTED_PREFIXES)), lambda prefix: pattern.startswith(prefix)
    ) & ~_is_user_writable(pattern)


def _compute_rule_coverage(writes: DataFrame, min_depth: int) -> DataFrame:
    """Compute the coverage of a candidate rule for each process and ancestor directory of the writes.

    Hosts and files are aggregated separately before exploding to ancestor directories, since there are far fewer
    of each than there are host-file pairs.
    """
    hosts = (
        writes.filter("learnt > 0 AND host_id IS NOT NULL")
        .select("process", "folder", "host_id")
        .distinct()
    )
    count_exprs = [F.expr("sum(learnt) AS learnt"), F.expr("sum(held_out) AS held_out")]
    files = writes.groupBy("process", "folder", "file", "is_harmful").agg(*count_exprs)
    return (
        explode_directories(union_by_name([hosts, files]), "folder", "directory")
        .filter(directory_depth(F.replace("directory", F.lit("*"))) >= min_depth)
        .groupBy(*_RULE_KEY, "host_id", "file", "is_harmful")
        .agg(*count_exprs)
        .groupBy(*_RULE_KEY)
        .agg(
            F.expr("sum(learnt) AS covered_events"),
            F.expr("count(host_id) AS host_count"),
            F.expr("count(file) FILTER (WHERE learnt > 0) AS file_count"),
            F.expr(
                "count(file) FILTER (WHERE learnt > 0 AND is_harmful) AS harmful_files"
            ),
            F.expr("sum(held_out) AS held_out_events"),
            F.expr("sum(if(is_harmful, held_out, 0)) AS held_out_harmful_events"),
        )
    )


def _drop_nested_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose directory is nested under that of another rule for the same process."""
    ancestors = explode_directories(
        rules.select(*_RULE_KEY), "directory", "above"
    ).filter("above != directory")
    rule_lookup = Lookup(
        rules.selectExpr("process", "directory AS above"), "process", "above"
    )
    return rules.join(
        join_lookups(ancestors, rule_lookup, how="left_semi"),
        list(_RULE_KEY),
        "left_anti",
    )


def _exclude_covered_writes(writes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the writes that are not under any rule's directory."""
    ancestors = explode_directories(
        writes.select("folder").distinct(), "folder", "directory"
    )
    covered_folders = join_lookups(
        ancestors, Lookup(rules.select("directory"), "directory"), how="left_semi"
    )
    return join_lookups(writes, Lookup(covered_folders, "folder"), how="left_anti")


def _escape_glob(column: str) -> Column:
    """Escape rule pattern metacharacters, except ``*``, by wrapping each in a character class."""
    return F.regexp_replace(column, r"[\[%_]", "[$0]")
