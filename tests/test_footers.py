"""Test that invalid data files (all synthetic) are identified in any storage layout before a report reads them."""

import shutil
from datetime import UTC

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlens.jobs.bundle import ReportBundle
from fleetlens.plans.load import performance_history
from fleetlens.plans.quality import snapshot_file_audit
from fleetlens.sources.footers import SMALL_SCAN_MAX_FILES, check_data_files
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.snapshot import CatalogSnapshot, Snapshot, SnapshotError
from tests.support import AS_OF, make_arrow_table, get_physical_plan, collect_sorted

FILENAMES_TABLE = make_arrow_table(
    "filenames", [{"filename_id": 1, "filename_ci": "a.exe"}]
)


def write_part_files(source, table_name, *parts):
    """Replace a table with a directory of numbered Parquet part files and return its path."""
    table_dir = source / f"{table_name}.parquet"
    table_dir.unlink(missing_ok=True)
    table_dir.mkdir(parents=True)
    for index, part in enumerate(parts):
        pq.write_table(part, table_dir / f"{index:03d}.parquet")
    return table_dir


def test_error_identifies_missing_struct_field(spark, snapshot_of):
    source = snapshot_of()
    rows = make_arrow_table("task_executions", [{"performance": {"ab_rows_m": 1.0}}])
    incomplete_struct = pa.struct(
        [field for field in rows["performance"].type if field.name != "ab_rows_m"]
    )
    invalid_rows = rows.drop_columns("performance").append_column(
        "performance", pa.array([{}], incomplete_struct)
    )
    write_part_files(source, "task_executions", rows, invalid_rows)
    with pytest.raises(
        SnapshotError,
        match=r"task_executions.performance.ab_rows_m is missing from .*001\.parquet",
    ):
        performance_history(spark, source)


@pytest.mark.parametrize(
    "kind", [pa.timestamp("us", UTC), pa.timestamp("ns"), pa.int64(), pa.date32()]
)
def test_rejects_incompatible_timestamp_types(spark, tmp_path, kind):
    rows = make_arrow_table("holder_rows", [{}])
    invalid_rows = rows.drop_columns("row_date").append_column(
        "row_date", pa.nulls(1, kind)
    )
    write_part_files(tmp_path, "holder_rows", rows, invalid_rows)
    with pytest.raises(
        SnapshotError,
        match=r"holder_rows.row_date is .*, not timestamp_ntz, in .*001\.parquet",
    ):
        Snapshot(spark, tmp_path).table("holder_rows")


def test_large_scan_validates_footers_on_executors_without_reading_rows(
    spark, tmp_path
):
    source = tmp_path / "copy [1] 100%"
    table_dir = write_part_files(
        source,
        "filenames",
        *[FILENAMES_TABLE] * 2 * SMALL_SCAN_MAX_FILES,
        FILENAMES_TABLE.drop_columns("filename_ci"),
    )
    for file in table_dir.iterdir():
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
    snapshot = Snapshot(spark, source)
    results_df = check_data_files(
        snapshot.unchecked("filenames", TABLES["filenames"].schema), "filenames"
    )
    assert "MapInArrow" in get_physical_plan(results_df) and collect_sorted(
        results_df, "row_count"
    ) == [(1,)] * (2 * SMALL_SCAN_MAX_FILES + 1)
    with pytest.raises(
        SnapshotError,
        match=rf"filename_ci is missing from .*100%.*{2 * SMALL_SCAN_MAX_FILES}\.parquet",
    ):
        snapshot.table("filenames")


def test_validates_files_on_hadoop_only_filesystems(spark, tmp_path):
    write_part_files(
        tmp_path,
        "filenames",
        *[FILENAMES_TABLE] * SMALL_SCAN_MAX_FILES,
        FILENAMES_TABLE.drop_columns("filename_id"),
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.footers.link./copy", tmp_path.as_uri()
    )
    with pytest.raises(
        SnapshotError, match="filename_id is missing from viewfs://footers/copy/"
    ):
        Snapshot(spark, "viewfs://footers/copy").table("filenames")


def test_accepts_schema_column_as_partition_column(spark, tmp_path):
    rows = make_arrow_table(
        "holder_rows", [{"source_table": "file_rules", "antibody_id": 3}]
    )
    pq.write_to_dataset(rows, tmp_path / "holder_rows.parquet", ["source_table"])
    assert collect_sorted(
        Snapshot(spark, tmp_path).side_table("file_rules"), "antibody_id"
    ) == [(3,)]


def test_rejects_file_outside_partition_directories(spark, snapshot_of):
    source = snapshot_of()
    rows = make_arrow_table("holder_rows", [{"source_table": "file_rules"}])
    table_dir = write_part_files(source, "holder_rows", pa.concat_tables([rows] * 2))
    pq.write_to_dataset(rows, table_dir, ["source_table"])
    assert (
        Snapshot(spark, source)
        .unchecked("holder_rows", TABLES["holder_rows"].schema)
        .count()
        == 1
    )
    with pytest.raises(
        SnapshotError,
        match=r"divided by source_table, but .*000\.parquet is in no such folder",
    ):
        Snapshot(spark, source).table("holder_rows")
    damaged_df = snapshot_file_audit(spark, source).filter("damaged_files > 0")
    assert collect_sorted(damaged_df.drop("first_fault")) == [("holder_rows", 1, 2, 1)]


def test_accepts_catalog_partition_with_custom_location(spark, tmp_path):
    partition_dir = write_part_files(tmp_path, "elsewhere", FILENAMES_TABLE)
    columns = "filename_id bigint, filename_ci string, site int"
    spark.sql(
        f"CREATE TABLE sites ({columns}) USING parquet PARTITIONED BY (site) LOCATION '{tmp_path / 'sites'}'"
    )
    try:
        spark.sql(
            f"ALTER TABLE sites ADD PARTITION (site = 1) LOCATION '{partition_dir}'"
        )
        spark.table("sites").filter("site = 1").createOrReplaceTempView(
            "sites_filenames"
        )
        assert collect_sorted(
            CatalogSnapshot(spark, "sites_", AS_OF).table("filenames")
        ) == [(1, "a.exe")]
    finally:
        spark.catalog.dropTempView("sites_filenames")
        spark.sql("DROP TABLE sites")


def test_rejects_table_directory_without_files(spark, tmp_path):
    write_part_files(tmp_path, "filenames")
    with pytest.raises(SnapshotError, match="filenames .* has no data"):
        Snapshot(spark, tmp_path).table("filenames")


def test_view_validation_checks_only_required_source_columns(spark, tmp_path):
    rows = pa.table({"id": [1], "text": ["a.exe"], "unused": [True]})

    def read_via_view(table_name, *parts):
        source_df = spark.read.parquet(
            str(write_part_files(tmp_path, table_name, *parts))
        )
        source_df.toDF("filename_id", "filename_ci", "unused").createOrReplaceTempView(
            "footers_filenames"
        )
        return CatalogSnapshot(spark, "footers_", AS_OF).table("filenames")

    assert read_via_view("sound", rows, rows.drop_columns("unused")).count() == 2
    with pytest.raises(
        SnapshotError, match=r"filenames.text is missing from .*001\.parquet"
    ):
        read_via_view("damaged", rows, rows.drop_columns("text"))


def test_audit_counts_all_damaged_files(spark, snapshot_of):
    source = snapshot_of()
    table_dir = write_part_files(
        source,
        "filenames",
        FILENAMES_TABLE,
        FILENAMES_TABLE.drop_columns("filename_ci"),
        FILENAMES_TABLE,
        FILENAMES_TABLE,
        FILENAMES_TABLE,
    )
    (table_dir / "002.parquet").write_bytes(
        (table_dir / "002.parquet").read_bytes()[:-20]
    )
    (table_dir / "003.parquet").write_bytes(b"")
    ((*counts, first_error),) = collect_sorted(
        snapshot_file_audit(spark, source).filter("damaged_files > 0")
    )
    assert counts == ["filenames", 2, 1, 3] and "filename_ci is missing" in first_error


def test_invalid_table_fails_only_dependent_reports(spark, small_fleet, tmp_path):
    for name in TABLES:
        shutil.copyfile(small_fleet / f"{name}.parquet", tmp_path / f"{name}.parquet")
    events = pq.read_table(small_fleet / "agent_events.parquet")
    write_part_files(
        tmp_path, "agent_events", events[:1000], events[1000:].drop_columns("subtype")
    )
    outcomes = ReportBundle(Snapshot(spark, tmp_path), tmp_path / "bundle").collect()
    assert [outcome.report for outcome in outcomes if outcome.status != "failed"] == [
        "file_purge_report"
    ]
    errors = [outcome.error for outcome in outcomes if outcome.status == "failed"]
    assert all(
        "agent_events.subtype is missing from" in error and "001.parquet" in error
        for error in errors
    )
