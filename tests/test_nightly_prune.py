import pytest

from fleetlens.jobs.nightly_prune import PRUNE_LOG, nightly_prune_run
from fleetlens.plans.dictionaries import orphan_entries
from fleetlens.plans.quality import dangling_reference_audit
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.snapshot import Snapshot, SnapshotError
from tests.support import ago, collect_sorted, make_standard_lookups

WEEK_SECONDS = 7 * 86_400


def test_each_prune_step_uses_output_of_previous_steps(spark, snapshot_of, tmp_path):
    old_date, recent_date = ago(days=30), ago(days=1)
    source = snapshot_of(
        server_lookups=make_standard_lookups(
            PurgeEventLogPeriod=WEEK_SECONDS,
            PurgeFileInstanceGroupPeriod=WEEK_SECONDS,
            PurgeAntibodiesPeriodDays=7,
            PurgeEventThreshold=2,
            PurgeEventTarget=50,
            ConfigurationTrackingDeleteRetentionHours=1,
        ),
        # Group 1 is timestamped and deleted at once, unreferencing file 1. Group 2 is timestamped but still in retention.
        antibody_instance_groups=[
            {
                "antibody_instance_group_id": group_id,
                "antibody_id": group_id,
                "group_type": group_type,
            }
            for group_id, group_type in [(1, 1), (2, 2), (3, 1)]
        ],
        antibodies=[
            {
                "antibody_id": file_id,
                "date_zero_file_count": old_date,
                "pathname_id": file_id,
            }
            for file_id in (1, 2)
        ],
        holder_rows=[
            {"source_table": "antibody_instances_deleted", "row_date": old_date},
            *[
                {
                    "source_table": "antibody_instances_deleted",
                    "row_date": recent_date,
                    "antibody_id": 1,
                }
            ]
            * 2,
            {"source_table": "uploaded_files", "antibody_id": 1, "event_id": 1},
            *(
                {"source_table": "alert_event_data", "event_id": event_id}
                for event_id in (2, 3, None)
            ),
        ],
        agent_events=[
            {
                "event_id": event_id,
                "date_created": old_date if event_id == 1 else recent_date,
            }
            for event_id in (1, 2, 3, 4)
        ],
        hostmain=[{"host_id": 1, "deleted": 1}],
        antibody_instances=[
            {"host_id": 1, "antibody_instance_group_id": 3, "filename_id": 1},
            {"filename_id": 2},
        ],
        pathnames=[{"pathname_id": 1}, {"pathname_id": 2}],
        filenames=[{"filename_id": 1}, {"filename_id": 2}],
    )
    assert collect_sorted(nightly_prune_run(spark, source, tmp_path / "pruned")) == [
        (1, "holder_rows", 7, 1, 6),
        (2, "antibody_instance_groups", 3, 2, 3),
        (3, "antibody_instance_groups", 3, 1, 2),
        (4, "antibodies", 2, 1, 1),
        (5, "holder_rows", 6, 2, 4),
        (6, "agent_events", 4, 1, 3),
        (7, "agent_events", 3, 1, 2),
        (8, "holder_rows", 4, 1, 3),
        (9, "antibody_instances", 2, 1, 1),
        (10, "pathnames", 2, 1, 1),
        (11, "filenames", 2, 1, 1),
    ]
    assert (
        "PurgeAntibodiesPeriodDays: 7\n   file_cutoff: 2024-01-24"
        in (tmp_path / "pruned" / PRUNE_LOG).read_text()
    )


def test_pruned_snapshot_is_complete_and_retains_referenced_entries(
    spark, rough_fleet, tmp_path
):
    before = Snapshot(spark, rough_fleet, ago(hours=1))
    row_counts = {
        row[1]: row[4]
        for row in collect_sorted(nightly_prune_run(spark, before, tmp_path / "pruned"))
    }
    after = Snapshot(spark, tmp_path / "pruned")
    assert after.as_of == before.as_of
    for name in TABLES:
        assert after.table(name).count() == row_counts.get(
            name, before.table(name).count()
        )
        pruned_df, original_df = (
            snapshot.table(name).drop("date_zero_file_count")
            for snapshot in (after, before)
        )
        assert pruned_df.exceptAll(original_df).isEmpty()
    assert orphan_entries(spark, after).isEmpty()
    with_original_dictionaries = after.replacing(
        "pathnames", before.table("pathnames")
    ).replacing("filenames", before.table("filenames"))
    assert collect_sorted(dangling_reference_audit(spark, after)) == collect_sorted(
        dangling_reference_audit(spark, with_original_dictionaries)
    )


def test_failed_prune_leaves_no_partial_output(
    spark, empty_fleet, tmp_path, monkeypatch
):
    def raise_snapshot_error(*_):
        raise SnapshotError("lost in the last steps")

    monkeypatch.setattr(
        "fleetlens.jobs.nightly_prune.used_entries", raise_snapshot_error
    )
    with pytest.raises(SnapshotError):
        nightly_prune_run(spark, empty_fleet, tmp_path / "pruned")
    assert not list(tmp_path.iterdir())
