import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetlens.operators.frames import create_literal_df
from fleetlens.storage.batch_tables import AppendTable, UpsertTable
from fleetlens.storage.location import FolderInUseError, Location
from fleetlens.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    get_checkpoint_folder,
)
from tests.support import sort_rows, collect_sorted


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(RuntimeError), Location(
        spark, tmp_path / "table"
    ).publishing() as staging_location:
        spark.range(3).write.parquet(str(staging_location))
        raise RuntimeError("stopped halfway")
    assert not list(tmp_path.iterdir())


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    (tmp_path / "notes").write_text("mine")
    with pytest.raises(FileExistsError):
        Location(spark, tmp_path / "notes").write_text("theirs")
    assert (tmp_path / "notes").read_text() == "mine"


def test_claimed_folder_rejects_different_job_config(spark, tmp_path):
    folder = (
        Location(spark, tmp_path)
        .claim({"job": "a", "cap": 1})
        .claim({"job": "a", "cap": 1})
    )
    with pytest.raises(FolderInUseError):
        folder.claim({"job": "a", "cap": 2})


def test_materialize_writes_to_checkpoint_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(Location(spark, file).uri).is_relative_to(
        get_checkpoint_folder(spark).uri
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    writer, reader = (
        AppendTable(
            Location(spark, tmp_path / "odd [name]"), "id bigint", merge_every=2
        )
        for _ in "ab"
    )
    assert reader.read().count() == 0
    for batch_id, start_id in [("b", 0), ("a", 2), ("b", 90), ("c-1", 4)]:
        writer.append(batch_id, spark.range(start_id, start_id + 2))
        assert reader.has(batch_id)
    assert reader.batches() == ["b", "a", "c-1"]
    assert collect_sorted(reader.read()) == [(value,) for value in range(6)]
    assert collect_sorted(reader.read(before="a")) == [(0,), (1,)]
    assert collect_sorted(reader.read_batch("a")) == [(2,), (3,)]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    schema = "key string, value int"
    rng = random.Random(9)
    table, expected = (
        UpsertTable(Location(spark, tmp_path), schema, ["key"], merge_every=2),
        {},
    )
    for batch_id in range(1, 12):
        upsert_keys, delete_keys = (rng.sample([None, *"abcde"], 2) for _ in range(2))
        upserts = dict.fromkeys(upsert_keys, batch_id)
        deletes_df = create_literal_df(spark, zip(delete_keys), "key string")
        table.upsert(
            batch_id,
            create_literal_df(spark, upserts.items(), schema),
            removed=deletes_df,
        )
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        } | upserts
        assert collect_sorted(table.read()) == sort_rows(expected.items())
        assert collect_sorted(table.read(matching=deletes_df)) == sort_rows(
            row for row in expected.items() if row[0] in delete_keys
        )
    folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert folders == {"000000008-8", "000000010-10", "000000011-11"}


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        file, *_ = materialize(unscoped_df).inputFiles()
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists() and unscoped_df.count() == 3


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    def build_df():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0]

    intermediate_dfs = []
    assert materialize_with_cleanup(spark, build_df).count() == 3
    assert not any(
        Location(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )
