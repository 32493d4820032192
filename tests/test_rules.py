"""Tests for custom rule compilation and matching, using hand-computed expected results."""

import pytest

from fleetlens.operators.chunks import RowCapExceeded
from fleetlens.plans.rules import (
    compiled_rule_patterns,
    effective_rules,
    rule_macro_expansion,
)
from fleetlens.plans.unapproved import (
    best_rule_match,
    rule_removal_impact,
    rule_shadowing,
    unapproved_candidates,
    unapproved_files,
)
from tests.support import (
    NEW_FILE,
    ago,
    make_allow_rule,
    collect_as_dict,
    events,
    collect_sorted,
)

WRITE_DISCOVERY_PARAM = "DiscoveredBy[Kernel:Write] FileCreated[1]"


def make_new_file_events(*rows):
    return events(
        *rows,
        subtype=NEW_FILE,
        event_time=ago(days=1),
        filename_id=1,
        param1=WRITE_DISCOVERY_PARAM,
    )


def make_path_rows(*paths):
    return [
        {"pathname_id": pathname_id, "pathname_ci": path}
        for pathname_id, path in enumerate(paths, 1)
    ]


def names(*filenames):
    return [
        {"filename_id": filename_id, "filename_ci": filename}
        for filename_id, filename in enumerate(filenames, 1)
    ]


def test_globs_are_converted_to_like_patterns(spark, snapshot_of):
    layout_independent_cases = {
        "<System>\\": r"c:\windows\system32\%",
        r"<WINDOWS>a\<windows>\?": r"c:\windows\a\c:\windows\_",
        r"x\<windows>": r"x\<windows>",
        r"<Desktop>\\*": r"<Desktop>\%",
        "\\\\srv\\\\share\\": r"\\srv\\share\%",
        "\\tmp\\": r"%\tmp\%",
        "\\": r"%\%",
        "a.exe": "%a.exe",
        "$1": "%$1",
        "a\\\n": "a\\\n",
        "": "%",
        "*": "%",
        "**": "%%",
        None: None,
    }
    expected = {
        glob: (pattern, pattern) for glob, pattern in layout_independent_cases.items()
    }
    expected[r"<AppData>\**.exe"] = (
        r"c:\users\%\appdata\roaming\%.exe",
        r"c:\documents and settings\%\application data\%%.exe",
    )
    rules = [
        {"rule_id": rule_id, "path_pattern": glob}
        for rule_id, glob in enumerate(expected)
    ]
    expanded_df = rule_macro_expansion(spark, snapshot_of(custom_rules=rules)).filter(
        "field = 'path_pattern'"
    )
    assert [row[2:] for row in collect_sorted(expanded_df)] == list(expected.values())


def test_child_rules_inherit_from_master_allow_rules(spark, snapshot_of):
    master, child = make_allow_rule(
        1, "c:\\a\\", priority_bucket=1, group_priority=2, priority=3
    )
    rules = [
        master,
        child | {"priority": 4, "priority_bucket": 9, "procname": "own.exe"},
        child | {"rule_id": 11, "op_type": 2},
        child | {"rule_id": 12, "deleted": 1},
        child | {"rule_id": 13, "deleted": 1, "op_type": 1},
        make_allow_rule(2, "childless")[0],
        *make_allow_rule(3, "blocking", exec_action_mask=4),
        *make_allow_rule(4, "disabled", enabled=0),
        *make_allow_rule(5, None, priority_bucket=None, platform_name="WINDOWS "),
    ]
    effective_df = effective_rules(spark, snapshot_of(custom_rules=rules))
    assert collect_sorted(
        effective_df, "rule_id", "path", "process", "policy", "rule_rank"
    ) == [
        (13, "c:\\a\\", "*", "All Policies", -100200003),
        (1001, "c:\\a\\", "own.exe", "All Policies", -100200007),
        (1005, None, "*", "All Policies", None),
    ]


def test_user_lists_are_split_and_system_process_maps_to_system_user(
    spark, snapshot_of
):
    cases = [
        ("|a|b|", "*", ["a", "b"]),
        ("a||b", "*", ["a", "b"]),
        ("a||", "*", ["a"]),
        ("a|||b", "*", ["a", "", "b"]),
        ("||a", "*", ["", "a"]),
        ("a| |?*|  ", "*", ["a", " ", "_%"]),
        ("|", "*", []),
        ("", "*", []),
        (None, "*", ["%"]),
        ("a|b", "= ", ["NT AUTHORITY\\SYSTEM", "b"]),
    ]
    rules = [
        row
        for rule_id, (users, process, _) in enumerate(cases, 1)
        for row in make_allow_rule(rule_id, "x", process, user_names=users)
    ]
    patterns_df = compiled_rule_patterns(spark, snapshot_of(custom_rules=rules))
    assert collect_sorted(
        patterns_df, "master_rule_id", "entry_no", "user_pattern", "process_pattern"
    ) == [
        (rule_id, entry_no, user, "%")
        for rule_id, (_, _, users) in enumerate(cases, 1)
        for entry_no, user in enumerate(users, 1)
    ]


def test_best_ranked_matching_rule_is_selected(spark, snapshot_of):
    source = snapshot_of(
        custom_rules=[
            *make_allow_rule(1, r"c:\a_b\*"),
            *make_allow_rule(2, r"c:\ranked\*", priority=5),
            *make_allow_rule(3, r"c:\ranked\*", priority=9),
            *make_allow_rule(
                4, r"c:\ranked\*", priority_bucket=None, user_names="admin"
            ),
            *make_allow_rule(5, r"c:\lab\*", policy_name="lab "),
            *make_allow_rule(6, "<Profile>\\"),
            *make_allow_rule(7, "*", process=None),
        ],
        pathnames=make_path_rows(
            r"C:\AXB", r"c:\ranked", r"c:\lab", r"c:\documents and settings\ann"
        ),
        filenames=names("f.exe"),
        hostmain=[{"host_id": 1, "policy_name": "LAB"}],
        agent_events=make_new_file_events(
            {"pathname_id": 1},
            {"pathname_id": 2},
            {"pathname_id": 2, "username": "Admin"},
            {"pathname_id": 3, "host_id": 1},
            {"pathname_id": 3, "host_id": 2},
            {"pathname_id": 4},
        ),
    )
    assert collect_as_dict(
        best_rule_match(spark, source), "event_id", "master_rule_id"
    ) == {
        1: 1,
        2: 3,
        3: 4,
        4: 5,
        5: None,
        6: 6,
    }
    shadowing_df = (
        rule_shadowing(spark, source)
        .filter("master_rule_id IN (2, 3, 7)")
        .drop("rule_name")
    )
    assert collect_sorted(shadowing_df) == [
        (2, 2, 0, "shadowed", 3),
        (3, 2, 1, "deciding", 4),
        (7, 0, 0, "idle", None),
    ]
    uncovered_counts = collect_as_dict(
        rule_removal_impact(spark, source), "master_rule_id", "uncovered_events"
    )
    assert uncovered_counts == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1, 6: 1, 7: 0}


def test_unapproved_candidates_filters_events_and_parses_discovered_by(
    spark, snapshot_of
):
    source = snapshot_of(
        filenames=names("f.exe", "A.JAR", ""),
        agent_events=make_new_file_events(
            {"event_time": ago(days=7)},
            {"param1": "discoveredby[Kernel:Write]"},
            {"param1": "DiscoveredByFileCreated[x] FileCreated", "filename_id": 3},
            {"param1": None},
            {"param1": "DISCOVEREDBY[ProcessStart]"},
            {"filename_id": 2},
            {"filename_id": 99},
            {"event_time": ago(days=0)},
        ),
    )
    candidates_df = unapproved_candidates(spark, source, row_cap=3)
    assert collect_as_dict(candidates_df, "event_id", "discovered_by") == {
        1: "Kernel:Write",
        2: "",
        3: "",
    }
    with pytest.raises(RowCapExceeded):
        unapproved_candidates(spark, source, row_cap=2)


def test_rule_matched_files_without_local_path_are_excluded(spark, snapshot_of):
    source = snapshot_of(
        custom_rules=make_allow_rule(1, "a_b.exe"),
        pathnames=make_path_rows(r"c:\x", r"\\srv\share"),
        filenames=names("a_b.exe", "other.exe"),
        agent_events=make_new_file_events(
            {"pathname_id": 1},
            {"pathname_id": 2},
            {"pathname_id": None},
            {"pathname_id": None, "filename_id": 2},
            {
                "pathname_id": 2,
                "filename_id": 2,
                "process_pathname_id": 2,
                "process_filename_id": 2,
            },
        ),
    )
    assert collect_sorted(
        unapproved_files(spark, source), "event_id", "rule_name", "custom_rule_path"
    ) == [
        (1, "Rule: rule 1", "*a?b.exe"),
        (4, "Unapproved", ""),
        (5, "Remote Execution", ""),
    ]


@pytest.mark.parametrize("pattern", ["ΠΡΟΣ*", "προσ*", "*Σ"])
def test_greek_sigma_forms_match_regardless_of_wildcard_position(
    spark, snapshot_of, pattern
):
    source = snapshot_of(
        custom_rules=make_allow_rule(1, rf"c:\x\{pattern}"),
        agent_events=events(
            {},
            subtype=NEW_FILE,
            event_time=ago(days=1),
            pathname_id=1,
            filename_id=1,
            param1="",
        ),
        pathnames=[{"pathname_id": 1, "pathname_ci": r"c:\x"}],
        filenames=[{"filename_id": 1, "filename_ci": "ΠΡΟΣΦΟΡΕΣ"}],
    )
    assert collect_sorted(best_rule_match(spark, source), "master_rule_id") == [(1,)]
