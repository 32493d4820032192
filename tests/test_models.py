import json
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetlens.models.capacity import event_volume_forecast, task_duration_model
from fleetlens.models.clusters import ACTIVITY_SHARES, host_activity_clusters
from fleetlens.models.rule_synthesis import rule_set_synthesis
from fleetlens.models.threat import ThreatModel, build_file_features, file_threat_scores
from fleetlens.plans.unapproved import best_rule_match
from fleetlens.sources.snapshot import Snapshot
from tests.support import (
    BLOCK,
    NEW_FILE,
    ago,
    make_allow_rule,
    make_arrow_table,
    collect_as_dict,
    events,
    collect_sorted,
    get_sample_folder,
    fetch_sql_rows,
)


def copy_with_modified_table(source, target, table, transform):
    shutil.copytree(source, target, copy_function=shutil.copyfile)
    rows = pq.read_table(target / f"{table}.parquet").to_pylist()
    pq.write_table(
        make_arrow_table(table, transform(rows)), target / f"{table}.parquet"
    )
    return target


def area_under_roc(scores_and_labels):
    positive_scores, negative_scores = (
        np.array([score for score, label in scores_and_labels if label == target_label])
        for target_label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def best_k_means_cost(points, runs=10):
    costs = []
    for seed in range(runs):
        centroids = np.random.default_rng(seed).permutation(points)[:5]
        for _ in range(100):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_threat_scores_beat_heuristic_baseline_without_label_leakage(
    spark, fleet, tmp_path
):
    scores = collect_as_dict(
        file_threat_scores(spark, fleet, tmp_path / "model"), "antibody_id", "score"
    )
    held_out = fetch_sql_rows(
        fleet,
        "SELECT antibody_id, threat > 0, coalesce(publisher_id = 0, false)::INT + (company IS NULL)::INT"
        " FROM antibodies WHERE threat IS NOT NULL AND antibody_id % 5 = 0",
    )
    auc = area_under_roc([(scores[file_id], label) for file_id, label, _ in held_out])
    assert auc > area_under_roc(
        [(baseline_score, label) for _, label, baseline_score in held_out]
    )
    assert all(0 <= score <= 1 for score in scores.values())
    reported_metrics = json.loads((tmp_path / "model" / "model.json").read_text())[
        "held_out"
    ]
    assert reported_metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    rescored_df = ThreatModel.load(spark, tmp_path / "model").score(
        build_file_features(Snapshot(spark, fleet))
    )
    assert collect_as_dict(rescored_df, "antibody_id", "score") == pytest.approx(scores)

    def flip_held_out_labels(rows):
        labels = {file_id: label for file_id, label, _ in held_out}
        return [
            (
                row | {"threat": int(not labels[row["antibody_id"]])}
                if row["antibody_id"] in labels
                else row
            )
            for row in rows
        ]

    flipped_source = copy_with_modified_table(
        fleet, tmp_path / "flipped", "antibodies", flip_held_out_labels
    )
    assert collect_as_dict(
        file_threat_scores(spark, flipped_source), "antibody_id", "score"
    ) == pytest.approx(scores)


@pytest.mark.parametrize(("threat", "score"), [(3, 1.0), (0, 0.0), (None, 0.0)])
def test_single_class_training_data_falls_back_to_base_rate(
    spark, snapshot_of, tmp_path, threat, score
):
    files = [
        {"antibody_id": 1, "threat": threat},
        {"antibody_id": 2},
        {"antibody_id": 5, "threat": 1},
    ]
    scores_df = file_threat_scores(
        spark, snapshot_of(antibodies=files), tmp_path / "model"
    )
    assert collect_as_dict(scores_df, "antibody_id", "score") == dict.fromkeys(
        [1, 2, 5], score
    )
    assert ThreatModel.load(spark, tmp_path / "model") == ThreatModel(score, None)


def test_clustering_cost_is_comparable_to_reference_k_means(spark, fleet):
    hosts = host_activity_clusters(spark, fleet).collect()
    expected_new_file_shares = fetch_sql_rows(
        fleet,
        "SELECT host_id, count(*), count(*) FILTER (subtype = 1003) / count(*) FROM agent_events"
        " WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(*) >= 20",
    )
    assert sorted(host[:3] for host in hosts) == expected_new_file_shares
    points = np.array([[host[share] for share in ACTIVITY_SHARES] for host in hosts])
    clusters = np.array([host.cluster for host in hosts])
    distances = [
        np.linalg.norm(point - points[clusters == cluster].mean(axis=0))
        for point, cluster in zip(points, clusters)
    ]
    assert set(clusters) == set(range(5))
    assert [host.distance for host in hosts] == pytest.approx(distances)
    assert sum(np.square(distances)) <= 1.05 * best_k_means_cost(points)


def test_similar_hosts_share_a_cluster(spark, snapshot_of, empty_fleet):
    rows = [
        {"host_id": host, "subtype": BLOCK if host < 3 else None}
        for host in (1, 2, 3)
        for _ in range(20)
    ]
    hosts_df = host_activity_clusters(
        spark, snapshot_of(agent_events=events(*rows, {"host_id": 4}))
    )
    assert collect_as_dict(hosts_df, "host_id", "cluster") in (
        {1: 0, 2: 0, 3: 1},
        {1: 1, 2: 1, 3: 0},
    )
    assert host_activity_clusters(spark, empty_fleet).dtypes == hosts_df.dtypes


def test_duration_model_fits_linear_data_exactly_and_skips_insufficient_data(
    spark, snapshot_of
):
    runs = [("Line ", size, 3 * size) for size in (10**6, 10**7, 3 * 10**7)] + [
        ("flat", 5, ms) for ms in (1, 2, 3)
    ]
    rows = [
        {"task_name": name, "output_size": size, "duration_ms": ms}
        for name, size, ms in runs
    ]
    models = collect_sorted(
        task_duration_model(spark, snapshot_of(task_executions=rows))
    )
    assert models == [
        ("flat", 3, None, None, None),
        ("line", 3, 0, pytest.approx(3), 0),
    ]


def test_forecast_matches_least_squares_fit(spark, snapshot_of):
    counts = np.random.default_rng(0).integers(0, 4, 42) * (np.arange(42) // 10)
    rows = [
        {"date_created": ago(days=42 - day)}
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    design_matrix = np.array([[day, *np.eye(7)[day % 7]] for day in range(56)])
    coefficients = np.linalg.lstsq(design_matrix[:42], counts)[0]
    forecast = collect_sorted(
        event_volume_forecast(spark, snapshot_of(agent_events=events(*rows)))
    )
    assert [row[2] for row in forecast] == pytest.approx(
        design_matrix[42:] @ coefficients
    )
    assert forecast[0][3] == pytest.approx(coefficients[0])


def test_rules_exclude_harmful_files_and_user_controlled_processes(
    spark, snapshot_of, caplog
):
    folders = [
        r"c:\apps\clean_[1]\bin",
        r"c:\apps\clean_[1]\lib",
        r"c:\users\ann\downloads",
        "/usr/local/bin",
    ]
    # Each tuple holds the IDs of (folder, process folder, process filename, file); file 4 is harmful.
    writes = [
        (0, 0, 1, 1),
        (1, 0, 2, 2),
        (2, 0, 1, 3),
        (2, 0, 2, 4),
        (2, 2, 1, 3),
        (2, None, 1, 3),
        (3, 0, 1, 5),
    ]
    columns = (
        "pathname_id",
        "process_pathname_id",
        "process_filename_id",
        "antibody_id",
    )
    rows = [
        dict(zip(columns, write), host_id=host)
        for write in writes
        for host in (1, 2, 3)
    ]
    source = snapshot_of(
        agent_events=events(
            *rows, subtype=NEW_FILE, event_time=ago(days=10), filename_id=1, param1=""
        ),
        pathnames=[
            {"pathname_id": pathname_id, "pathname_ci": folder}
            for pathname_id, folder in enumerate(folders)
        ],
        filenames=[
            {"filename_id": 1, "filename_ci": "Updater.exe"},
            {"filename_id": 2, "filename_ci": "browser.exe"},
        ],
        antibodies=[{"antibody_id": 4, "threat": 2}],
    )
    output_columns = (
        "rule_no",
        "path_pattern",
        "procname",
        "coverage",
        "ineligible_events",
    )
    expected_rules = [
        (1, r"c:\apps\clean[_][[]1]\*", "*", 6 / 21, 3),
        (2, r"c:\users\*", r"c:\apps\clean[_][[]1]\bin\updater.exe", 9 / 21, 3),
    ]
    assert (
        collect_sorted(
            rule_set_synthesis(spark, source, target_coverage=0.25), *output_columns
        )
        == expected_rules[:1]
        and not caplog.text
    )
    assert (
        collect_sorted(rule_set_synthesis(spark, source), *output_columns)
        == expected_rules
        and "only 9 of 21 events" in caplog.text
    )


def test_rules_outside_protected_folders_are_flagged(spark, snapshot_of):
    folders = [
        r"c:\program files\acme",
        r"d:\build\out",
        r"\\files\team\tools",
        r"c:\program filesx\acme",
    ]
    rows = [
        {"pathname_id": pathname_id, "host_id": host}
        for pathname_id in range(len(folders))
        for host in (1, 2, 3)
    ]
    source = snapshot_of(
        agent_events=events(
            *rows, subtype=NEW_FILE, event_time=ago(days=10), filename_id=1, param1=""
        ),
        pathnames=[
            {"pathname_id": pathname_id, "pathname_ci": folder}
            for pathname_id, folder in enumerate(folders)
        ],
        filenames=[{"filename_id": 1, "filename_ci": "tool.exe"}],
    )
    flags = dict(
        collect_sorted(
            rule_set_synthesis(spark, source, target_coverage=1),
            "path_pattern",
            "check_permissions",
        )
    )
    assert flags == {folder + r"\*": folder != folders[0] for folder in folders}


def test_synthesized_rules_cover_most_held_out_events_when_applied(spark, tmp_path):
    fleet = get_sample_folder("sf0.1")
    rules = rule_set_synthesis(spark, fleet).collect()
    new_rule_rows = [
        row
        for rule in rules
        for row in make_allow_rule(
            10_000 + rule.rule_no, rule.path_pattern, rule.procname
        )
    ]
    updated_source = copy_with_modified_table(
        fleet, tmp_path / "improved", "custom_rules", lambda rows: rows + new_rule_rows
    )
    unmatched_before, unmatched_after = (
        {
            row.event_id
            for row in best_rule_match(spark, source)
            .filter("rule_id IS NULL")
            .collect()
        }
        for source in (fleet, updated_source)
    )
    reported_count = sum(rule.held_out_events for rule in rules)
    newly_matched = unmatched_before - unmatched_after
    assert max(rule.held_out_coverage for rule in rules) == pytest.approx(
        reported_count / len(unmatched_before)
    )
    assert len(newly_matched) >= reported_count > 0.5 * len(unmatched_before)
    assert sum(rule.held_out_harmful_events for rule in rules) < 0.03 * reported_count
    harmful_rows = fetch_sql_rows(
        fleet,
        "SELECT event_id FROM agent_events JOIN antibodies USING (antibody_id) WHERE threat > 0",
    )
    harmful_ids = {event_id for (event_id,) in harmful_rows}
    assert len(harmful_ids & newly_matched) / len(newly_matched) < len(
        harmful_ids & unmatched_before
    ) / len(unmatched_before)
