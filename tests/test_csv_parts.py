import codecs
import csv
import io
import random

import pytest

from fleetlens.jobs import headers
from fleetlens.jobs.bundle_import import ingest_legacy_folder
from fleetlens.sources.csv import read_text_table
from fleetlens.storage.location import Location
from tests.support import sort_rows, collect_sorted, session_settings

SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "499"}


def to_csv_bytes(rows, line_end="\r\n"):
    def format_record(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n") + line_end

    return codecs.BOM_UTF8 + "".join(map(format_record, rows)).encode()


@pytest.mark.parametrize("line_end", ["\r\n", "\n", "\r"])
def test_splits_large_file_across_partitions_and_preserves_fields(
    spark, tmp_path, line_end
):
    # Synthetic fields built from tokens that could be mistaken for a field or record boundary. Two span several splits.
    rng = random.Random(1)
    tokens = ['"', '""', ",", "\r\n", "\n", "\r", "a", " ", "é", "﻿", "￿"]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(3))
        for _ in range(400)
    ]
    rows[100], rows[200] = ("a", "x,y,z\r\n" * 300, "b"), ("c", "d", "e" * 2000)
    (tmp_path / "export.csv").write_bytes(
        to_csv_bytes([("one", 't"wo', "three"), *rows], line_end)
    )
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        df = read_text_table(Location(spark, tmp_path / "export.csv"))
        assert max(df.rdd.glom().map(len).collect()) < len(rows) / 8
        assert df.columns == ["one", 't"wo', "three"] and collect_sorted(
            df
        ) == sort_rows(rows)


def test_split_read_matches_unsplit_read_with_malformed_quotes_and_mixed_line_endings(
    spark, tmp_path
):
    # Synthetic malformed records.
    records = [
        '5" disk,a\r\n',
        '"b"c",d\r\n',
        "\r\n",
        'e,f\n"g\r\n',
        'h,"i"\n"j\r\n",k\r\n',
        '"\r\n",""""\r\n',
    ]
    text = "one,two\r\n" + "".join(random.Random(2).choices(records, k=600)) + "no,end"
    (tmp_path / "export.csv").write_bytes(text.encode())
    export = Location(spark, tmp_path / "export.csv")
    unsplit_rows = collect_sorted(read_text_table(export))
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        assert collect_sorted(read_text_table(export)) == unsplit_rows


def test_ingest_reports_per_file_stats_for_large_and_small_files(spark, tmp_path):
    def make_record(index):
        return [
            f"rule\r\n{index:04d}" if column == "rule_name" else ""
            for column in headers.RULE_APPROVALS
        ]

    row_counts = {
        "RuleAnalysis_1.csv": 300,
        "RuleAnalysis 2.csv": 200,
        "RuleAnalysis_3.csv": 2,
    }
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name, row_count in row_counts.items():
        (input_dir / name).write_bytes(
            to_csv_bytes(
                [headers.RULE_APPROVALS.values(), *map(make_record, range(row_count))]
            )
        )
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        file_stats = collect_sorted(
            ingest_legacy_folder(spark, input_dir, tmp_path / "out")
        )
    nulls_per_row = len(headers.RULE_APPROVALS) - 1
    assert file_stats == sort_rows(
        (name, "rule_approvals_report", n, nulls_per_row * n, 10 * n)
        for name, n in row_counts.items()
    )
    output_df = spark.read.parquet(
        str(tmp_path / "out" / "rule_approvals_report.parquet")
    )
    rows_per_task = [
        count for _, count in output_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_task) == sum(row_counts.values()) and max(rows_per_task) < 50
