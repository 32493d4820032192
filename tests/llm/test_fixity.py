"""Fixity checks on synthetic, deliberately corrupted WARC archives."""

import gzip
import io
import random
from collections import Counter
from datetime import datetime

import pytest

from fleetlens.llm.fixity import audit_replicas, compare_trees, build_merkle_trees
from fleetlens.llm.warc import read_members, read_warc, write_warc
from fleetlens.operators.frames import create_literal_df
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import sort_rows, collect_sorted


def build_warc_archive(spark, rows, output_dir):
    pages = add_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )
    write_warc(pages.coalesce(1), output_dir, datetime(2024, 1, 1))
    return b"".join(file.read_bytes() for file in output_dir.glob("part-*.warc.gz"))


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    rows = [
        (page_id, f"http://example.org/{page_id}", generate_text(page_id, 300))
        for page_id in range(300)
    ]
    return build_warc_archive(
        spark, rows, tmp_path_factory.mktemp("archive") / "original"
    )


@pytest.fixture
def replicas(tmp_path):
    def write_replicas(**files_by_replica):
        for replica, files in files_by_replica.items():
            (tmp_path / replica / "a day").mkdir(parents=True)
            for name, content in files.items():
                (tmp_path / replica / "a day" / f"{name}.warc.gz").write_bytes(content)
        return {replica: tmp_path / replica for replica in files_by_replica}

    return write_replicas


def parse_members(content):
    return list(read_members(io.BytesIO(content)))


def flip_bit(content, position):
    return content[:position] + bytes([content[position] ^ 1]) + content[position + 1 :]


def test_edge_case_pages_round_trip(spark, tmp_path):
    forged_html = "é\r\n\r\nWARC/1.1\r\nWARC-Type: forged\r\n\r\n\0"
    long_html = "x" * 2**24
    rows = [
        (1, "http://a.org/ \r\n", forged_html),
        (2, "http://b.org/", long_html),
        *[(None, None, None)] * 2,
    ]
    assert (
        gzip.decompress(build_warc_archive(spark, rows, tmp_path / "odd [1]")).count(
            b"WARC-Record-ID"
        )
        == 4
    )
    expected_pages = [
        ("", ""),
        ("", ""),
        ("http://a.org/%20%0D%0A", forged_html),
        ("http://b.org/", long_html),
    ]
    records = read_warc(spark, tmp_path / "odd [1]").selectExpr(
        "type", "url", "string(payload)"
    )
    assert collect_sorted(records) == [("response", *page) for page in expected_pages]


def test_bit_flip_affects_only_its_own_record(original):
    content = original[: parse_members(original)[3].offset]
    members = parse_members(content)
    for position in range(members[1].offset, members[2].offset):
        first, corrupted, last = parse_members(flip_bit(content, position))
        assert (first, last) == (
            members[0],
            members[2],
        ) and corrupted.digest != members[1].digest


def test_locates_corruption_by_majority_vote(spark, original, replicas):
    records = parse_members(original)
    corrupted = records[7]
    altered = records[150]
    truncated = records[299]
    # The fifth byte of a gzip member is part of its MTIME field, which no checksum covers.
    replica_dirs = replicas(
        east={"crawl": flip_bit(original, corrupted.offset + 50), "same": original},
        west={"crawl": flip_bit(original, altered.offset + 4), "same": original},
        tape={"crawl": original[: truncated.offset], "same": original},
    )
    faults = {
        corrupted: {"east": "unreadable"},
        altered: {"west": "altered"},
        truncated: {"tape": "missing"},
    }
    assert collect_sorted(
        audit_replicas(spark, replica_dirs),
        "file",
        "offset",
        "url",
        "replica",
        "finding",
    ) == sort_rows(
        (
            "a day/crawl.warc.gz",
            record.offset,
            record.header("WARC-Target-URI"),
            name,
            fault.get(name, "intact"),
        )
        for record, fault in faults.items()
        for name in replica_dirs
    )


def test_reports_ties_missing_files_and_identical_corruption(spark, original, replicas):
    record = original[: parse_members(original)[1].offset]
    replica_dirs = replicas(
        east={"tie": record, "lost": record, "junk": b"junk"},
        west={"tie": flip_bit(record, 4), "junk": b"junk"},
    )
    findings = collect_sorted(
        audit_replicas(spark, replica_dirs), "file", "replica", "finding"
    )
    assert [row[2] for row in findings] == [
        "unreadable",
        "unreadable",
        "intact",
        "missing",
        "disputed",
        "disputed",
    ]


def test_comparison_skips_matching_subtrees(spark, original, replicas):
    trees = build_merkle_trees(
        spark,
        replicas(east={"crawl": original}, west={"crawl": flip_bit(original, 50)}),
    )
    pruned_trees = trees.filter(
        "NOT (replica = 'west' AND level = 0 AND offset >= 200000)"
    )
    assert pruned_trees.count() < trees.count()
    assert collect_sorted(compare_trees(pruned_trees, ["east", "west"]), "offset") == [
        (0,),
        (0,),
    ]


def test_empty_archives_have_no_findings(spark, tmp_path):
    assert build_warc_archive(spark, [], tmp_path / "empty") == b""
    assert (
        audit_replicas(
            spark, {"east": tmp_path / "empty", "west": tmp_path / "empty"}
        ).count()
        == 0
    )


def test_record_in_only_one_of_three_replicas_is_reported_as_extra(
    spark, original, replicas
):
    baseline = original[: parse_members(original)[299].offset]
    tampered_files = {"crawl": original, "planted": original[len(baseline) :]}
    replica_dirs = replicas(
        east=tampered_files, west={"crawl": baseline}, tape={"crawl": baseline}
    )
    findings = collect_sorted(
        audit_replicas(spark, replica_dirs), "file", "replica", "finding"
    )
    assert [row[1:] for row in findings] == [
        ("east", "extra"),
        ("tape", "absent"),
        ("west", "absent"),
    ] * 2


def test_inserted_byte_flags_one_record_and_swap_is_detected(spark, original, replicas):
    insert_at, _, _, first, second, swap_end = (
        member.offset for member in parse_members(original)[4:10]
    )
    with_extra_byte = original[: insert_at + 50] + b"!" + original[insert_at + 50 :]
    swapped = (
        original[:first]
        + original[second:swap_end]
        + original[first:second]
        + original[swap_end:]
    )
    replica_dirs = replicas(
        east={"crawl": with_extra_byte},
        west={"crawl": swapped},
        tape={"crawl": original},
    )
    faults = collect_sorted(
        audit_replicas(spark, replica_dirs).filter("finding != 'intact'"),
        "url",
        "replica",
        "finding",
    )
    moved = [
        (f"http://example.org/{page_id}", "west", "moved") for page_id in (7, 8, 9)
    ]
    assert faults == [("http://example.org/4", "east", "unreadable"), *moved]


def test_random_corruption_findings_match_brute_force(spark, original, replicas):
    rng = random.Random(4)
    replica_names = ("east", "west", "tape")
    mutators = {
        "same": lambda record: record,
        "redated": lambda record: flip_bit(record, 4),
        "gone": lambda record: b"",
        "broken": lambda record: record[:60] + bytes(rng.randrange(9)) + record[64:],
    }
    files = {name: {"a": b"", "b": b"", "c": b""} for name in replica_names}
    expected = []
    for file, rate in {"a": 0.005, "b": 0.05, "c": 1}.items():
        for index, member in enumerate(parse_members(original)):
            # Leave adjacent records intact so that each corrupt byte range maps to exactly one record.
            mutations = rng.choices(
                list(mutators), [1, *[rate * ((index + ord(file)) % 2)] * 3], k=3
            )
            votes = Counter(mutation for mutation in mutations if mutation != "broken")
            majority = next(
                (mutation for mutation in votes if 2 * votes[mutation] > votes.total()),
                None,
            )
            finding_by_mutation = (
                {"gone": "absent"}
                if majority == "gone"
                else {majority: "intact", "gone": "missing"}
            )
            url = (
                member.header("WARC-Target-URI")
                if {"same", "redated"} & set(mutations)
                else None
            )
            for name, mutation in zip(replica_names, mutations):
                files[name][file] += mutators[mutation](
                    original[member.offset : member.offset + member.length]
                )
                finding = (
                    finding_by_mutation.get(
                        mutation, "extra" if majority == "gone" else "altered"
                    )
                    if majority
                    else "disputed"
                )
                if mutation == "broken" or (url and len(set(mutations)) > 1):
                    expected.append(
                        (
                            f"a day/{file}.warc.gz",
                            url,
                            name,
                            "unreadable" if mutation == "broken" else finding,
                        )
                    )
    assert collect_sorted(
        audit_replicas(spark, replicas(**files)), "file", "url", "replica", "finding"
    ) == sort_rows(expected)
    assert len({row[-1] for row in expected}) == 7


def test_reads_archives_from_hadoop_only_file_system(
    spark, original, replicas, tmp_path
):
    replica_dirs = replicas(east={"crawl": original})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./data", tmp_path.as_uri()
    )
    assert collect_sorted(
        read_warc(spark, "viewfs://archives/data/east")
    ) == collect_sorted(read_warc(spark, replica_dirs["east"]))
