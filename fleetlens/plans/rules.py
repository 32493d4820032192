"""Custom rules: the effective rule set, its match patterns, and usage statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.paths import is_network_path
from fleetlens.functions.patterns import glob_to_like
from fleetlens.functions.text import equals_any, null_to_empty, string_map_literal
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.period import Period
from fleetlens.plans.vocabulary import CUSTOM_RULE_TYPE, nullify_zero_id
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot

ALL_POLICIES = "All Policies"
SYSTEM_USER = "NT AUTHORITY\\SYSTEM"

# Rule actions that allow a file to be executed or written.
PERMISSIVE_EXECUTE_ACTIONS = ("Allow", "Allow and Promote")
PERMISSIVE_WRITE_ACTIONS = ("Approve", "Approve as Installer", "Ignore")

# The folder each macro expands to on current versions of Windows.
MACRO_FOLDERS = {
    "<windows>": r"c:\windows",
    "<system>": r"c:\windows\system32",
    "<systemx86>": r"c:\windows\syswow64",
    "<ProgramFiles>": r"c:\program files",
    "<ProgramFilesx86>": r"c:\program files (x86)",
    "<CommonAppData>": r"c:\programdata",
    "<Profile>": r"c:\users\%",
    "<AppData>": r"c:\users\%\appdata\roaming",
    "<LocalAppData>": r"c:\users\%\appdata\local",
    "<InternetCache>": r"c:\users\%\appdata\local\microsoft\windows\temporary internet files",
}

# Overrides for macros that expand to a different folder in the legacy layout.
LEGACY_MACRO_FOLDERS = {
    "<CommonAppData>": r"c:\documents and settings\all users\application data",
    "<Profile>": r"c:\documents and settings\%",
    "<AppData>": r"c:\documents and settings\%\application data",
    "<LocalAppData>": r"c:\documents and settings\%\local settings\application data",
    "<InternetCache>": r"c:\documents and settings\%\local settings\temporary internet files",
}

PATTERN_COLUMNS = (
    "rule_id",
    "entry_no",
    "variant",
    "master_rule_id",
    "rule_name",
    "path_pattern",
    "process_pattern",
    "user_pattern",
    "policy",
    "date_modified",
    "rule_rank",
)


def effective_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return the enabled, permissive Windows rules, one row per child rule with values inherited from its master.

    When several rules match a file, the lowest ``rule_rank`` takes precedence.
    """
    snapshot = open_snapshot(spark, source)
    rules = snapshot.table("custom_rules")
    masters = rules.filter(
        f"rule_type = {CUSTOM_RULE_TYPE} AND enabled = 1 AND deleted = 0 AND hidden = 0"
    ).filter(equals_any("platform_name", "Windows"))
    children = rules.filter(
        "deleted = 0 OR (deleted = 1 AND (op_type != 0 OR exec_op_type != 0))"
    )

    def coalesce_with_master(column: str) -> Column:
        return F.expr(f"coalesce(child.{column}, master.{column})")

    def decode_action(
        operation_col: str, action_mask: Column, negation_mask: Column
    ) -> Column:
        """Decode one of the master's two actions. A child with an ``op_type`` inherits only the matching one."""
        is_applicable = F.expr(
            f"child.op_type IS NULL OR child.op_type = {operation_col}"
        )
        code = F.concat(
            operation_col, F.lit(":"), action_mask, F.lit(":"), negation_mask
        )
        return null_to_empty(
            F.when(is_applicable, snapshot.decode("rule_operation", code))
        )

    execute_action = decode_action(
        "master.exec_op_type",
        F.col("master.exec_action_mask"),
        F.col("master.exec_negation_mask"),
    )
    write_action = decode_action(
        "master.op_type",
        coalesce_with_master("action_mask"),
        coalesce_with_master("negation_mask"),
    )
    priority = F.expr(
        "coalesce(master.priority_bucket, child.priority_bucket) * 100000000"
        " + zeroifnull(master.group_priority) * 100000 + zeroifnull(master.priority) + zeroifnull(child.priority)"
    )
    return (
        children.alias("child")
        .join(masters.alias("master"), F.expr("child.master_rule_id = master.rule_id"))
        .select(
            "child.rule_id",
            "child.master_rule_id",
            "master.rule_name",
            execute_action.alias("execute_action"),
            write_action.alias("write_action"),
            coalesce_with_master("path_pattern").alias("path"),
            coalesce_with_master("procname").alias("process"),
            "master.user_names",
            F.expr("master.policy_name AS policy"),
            "master.date_modified",
            (-priority).alias("rule_rank"),
        )
        .fillna({"user_names": "*", "policy": ALL_POLICIES})
        .filter(
            equals_any("execute_action", *PERMISSIVE_EXECUTE_ACTIONS)
            | equals_any("write_action", *PERMISSIVE_WRITE_ACTIONS)
        )
    )


def with_match_patterns(
    rules: DataFrame, glob_col: str, current_col: str, legacy_col: str
) -> DataFrame:
    """Convert the glob in ``glob_col`` to ``LIKE`` patterns for the current and legacy folder layouts.

    A glob that ends in a backslash matches everything under that folder. A glob that starts with a single
    backslash, or contains no backslash, matches under any folder.
    """
    like_pattern = F.regexp_replace(glob_to_like(glob_col), r"\\\z", r"\\%")
    staged_df = rules.withColumns(
        {
            "_open": F.regexp_replace(like_pattern, r"\A(?=\\(?!\\))", "%"),
            "_macro": F.lower(F.regexp_extract(glob_col, r"\A<\w+>", 0)),
        }
    )
    local_pattern = F.coalesce(
        _expand_folder_macro(MACRO_FOLDERS),
        _collapse_double_backslashes(F.col("_open")),
    )
    resolved_pattern = F.when(is_network_path("_open"), F.col("_open")).otherwise(
        local_pattern
    )
    prefixed_pattern = F.regexp_replace(resolved_pattern, r"\A(?=[^\\]*\z)", "%")
    return (
        staged_df.withColumn(current_col, F.regexp_replace(prefixed_pattern, "%%", "%"))
        .withColumn(
            legacy_col,
            F.coalesce(_expand_folder_macro(LEGACY_MACRO_FOLDERS), current_col),
        )
        .drop("_open", "_macro")
    )


def _expand_folder_macro(macro_folders: dict[str, str]) -> Column:
    """Expand every occurrence of the glob's leading macro. Returns null if the macro is not in ``macro_folders``."""
    replacements = {
        macro.lower(): (folder + "\\").replace("\\", r"\\")
        for macro, folder in macro_folders.items()
    }
    folder = F.try_element_at(string_map_literal(replacements), "_macro")
    return _collapse_double_backslashes(
        F.regexp_replace("_open", F.expr("concat('(?i)', _macro)"), folder)
    )


def _collapse_double_backslashes(text: Column) -> Column:
    return F.regexp_replace(text, r"\\\\", r"\\")


def rule_macro_expansion(spark: SparkSession, source: Source) -> DataFrame:
    """Return the expanded path and process patterns of every rule, to show what each macro matches."""
    rules = open_snapshot(spark, source).table("custom_rules")
    globs = rules.unpivot("rule_id", ["path_pattern", "procname"], "field", "glob")
    return with_match_patterns(globs, "glob", "current_pattern", "legacy_pattern").drop(
        "glob"
    )


def explode_rule_users(rules: DataFrame) -> DataFrame:
    """Explode each rule's pipe-separated user list into one row per entry, as ``entry_no`` and ``user_pattern``.

    An entry may have a pipe on both sides, so ``a||b`` has two entries and it takes ``a|||b`` to get an empty one.
    The process ``=`` matches any process and replaces the first listed user with the system account.
    """
    entries = F.regexp_extract_all(
        glob_to_like("user_names"), F.lit(r"\G\|?+(?! *\z)([^|]*)\|?"), 1
    )
    is_system_process = equals_any("process", "=")
    return rules.select(
        "*", F.posexplode(entries).alias("entry_no", "user_pattern")
    ).withColumns(
        {
            "entry_no": F.expr("entry_no + 1"),
            "user_pattern": F.when(
                is_system_process & F.expr("entry_no = 0"), SYSTEM_USER
            ).otherwise(F.col("user_pattern")),
            "process": F.when(is_system_process, "").otherwise(F.col("process")),
        }
    )


def compiled_rule_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Compile the effective rules to match patterns: one row per user entry, plus a legacy variant if it differs."""
    entries = explode_rule_users(effective_rules(spark, source))
    entries = with_match_patterns(entries, "path", "current_path", "legacy_path")
    entries = with_match_patterns(
        entries, "process", "current_process", "legacy_process"
    )
    return (
        entries.selectExpr(
            "*",
            "stack(2, 'current', current_path, current_process, 'legacy', legacy_path, legacy_process)"
            " AS (variant, path_pattern, process_pattern)",
        )
        .filter(
            "variant = 'current' OR legacy_path != current_path OR legacy_process != current_process"
        )
        .selectExpr(*PATTERN_COLUMNS)
    )


def custom_rule_id() -> Column:
    """Return an event's custom rule id, or null if ``rule_type`` is set, as ``rule_id`` is then not a custom rule."""
    return F.expr("if(rule_type IS NULL, rule_id, NULL) AS rule_id")


def build_rule_name_lookup(snapshot: Snapshot) -> Lookup:
    """Return a lookup that adds ``own_rule_name`` and the user-facing ``rule_name``, taken from the master if any."""
    rules = snapshot.table("custom_rules")
    masters = rules.selectExpr("rule_id AS master_rule_id", "rule_name AS master_name")
    rule_names = rules.join(masters, "master_rule_id", "left").selectExpr(
        "rule_id",
        "rule_name AS own_rule_name",
        "coalesce(master_name, rule_name) AS rule_name",
    )
    return Lookup(rule_names, "rule_id")


def rule_usage(spark: SparkSession, source: Source, *, days: int = 28) -> DataFrame:
    """Summarize how often each master rule and its children fired, to identify noisy or unused rules."""
    snapshot = open_snapshot(spark, source)
    rules = snapshot.table("custom_rules")
    masters = rules.filter(
        f"rule_type = {CUSTOM_RULE_TYPE} AND deleted = 0 AND coalesce(master_rule_id, 0) IN (0, -1)"
    )
    masters = masters.selectExpr("rule_id AS master_id", "rule_name", "enabled")
    rule_to_master = rules.selectExpr(
        "rule_id",
        "explode(array_distinct(array(rule_id, master_rule_id))) AS master_id",
    )
    events = (
        snapshot.events(Period.after(snapshot.days_ago(days)))
        .filter("rule_type IS NULL AND rule_id IS NOT NULL")
        .select("rule_id", "host_id", "antibody_id", "event_time")
    )
    usage = (
        join_lookups(
            events,
            Lookup(rule_to_master.join(masters, "master_id", "left_semi"), "rule_id"),
            how="inner",
        )
        .groupBy("master_id")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("count(DISTINCT host_id) AS host_count"),
            F.count_distinct(nullify_zero_id()).alias("file_count"),
            F.expr("count(DISTINCT date(event_time)) AS active_days"),
            F.expr("max(event_time) AS last_fired"),
        )
    )
    return (
        masters.join(usage, "master_id", "left")
        .withColumnRenamed("master_id", "rule_id")
        .fillna(0, ["event_count", "host_count", "file_count", "active_days"])
    )
