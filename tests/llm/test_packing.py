import random
import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm.packing import ConflictPacker, Item, pack_best_fit, sequences
from fleetlens.llm.queries import packed_sequences
from fleetlens.operators.frames import create_literal_df
from tests.llm.support import generate_text, add_conflicting_columns, split_words
from tests.support import collect_as_dict, collect_sorted


def pack(spark, rows, partitions=1, **options):
    docs = add_conflicting_columns(
        create_literal_df(
            spark, rows, "doc_id long, source string, length long, family long"
        )
    )
    return ConflictPacker(**options).pack(
        docs.repartition(partitions), F.col("length"), F.col("family")
    )


def collect_validated_bins(packed_df, capacity):
    """Return the pieces in each bin, asserting that they are contiguous and fit within its capacity."""
    bins = defaultdict(list)
    for piece in packed_df.filter("size > 0").orderBy("offset").collect():
        assert (
            piece.offset
            == sum(previous.size for previous in bins[piece.bin_id])
            <= capacity - piece.size
        )
        bins[piece.bin_id].append(piece)
    return list(bins.values())


def brute_force_packing(item_specs):
    """Return the best-fit (bin, offset) for each (size, source, cluster).

    Each bin has capacity 10 and holds at most one item per cluster and two sources, never both 0 and 1.
    """
    bins, placements = [], []
    for size, source, cluster in item_specs:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_items in enumerate(bins)
            if (used := sum(item[0] for item in bin_items)) + size <= 10
            and cluster not in {item[2] for item in bin_items}
            and len(sources := {source, *(item[1] for item in bin_items)}) <= 2
            and sources != {0, 1}
        ]
        used, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        placements.append((bin_id, -used))
    return placements


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.integers(0, 3), st.integers(0, 5)), max_size=40
    )
)
def test_best_fit_selects_tightest_compatible_bin(item_specs):
    items = [
        Item(size, 1 << source, 1 << cluster, {0: 2, 1: 1}.get(source, 0))
        for size, source, cluster in item_specs
    ]
    assert list(pack_best_fit(items, 10, 2)) == brute_force_packing(item_specs)


def test_splitting_ordering_and_placement_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (n, str(rng.randrange(4)), rng.randint(1, 35), rng.randrange(40))
        for n in range(150)
    ]
    rows += rng.choices(rows, k=30)
    pieces = sorted(
        (doc_id, copy, start, min(length - start, 10), int(source), cluster)
        for (doc_id, source, length, cluster), copies in Counter(rows).items()
        for copy in range(copies)
        for start in range(0, length, 10)
    )
    total_tokens = sum(row[2] for row in rows)
    cluster_counts = Counter(piece[5] for piece in pieces if piece[3] < 10)
    pieces.sort(
        key=lambda piece: -(
            piece[3] / 10 + max(cluster_counts[piece[5]] - 1, 0) * 10 / total_tokens
        )
    )
    placements = brute_force_packing(piece[3:] for piece in pieces)
    packed_df = pack(
        spark, rows, partitions=3, capacity=10, max_sources=2, incompatible=[("0", "1")]
    )
    assert collect_sorted(packed_df.drop("source")) == sorted(
        piece[:4] + placement for piece, placement in zip(pieces, placements)
    )


def test_corpus_is_fully_packed_with_high_utilization(spark, corpus, corpus_texts):
    packed_df = packed_sequences(spark, corpus)
    texts = dict(corpus_texts)
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in corpus_texts}
    assert (
        collect_as_dict(
            packed_df.groupBy("doc_id").agg(F.sum("size").alias("sum")), "doc_id", "sum"
        )
        == word_counts
    )
    bins = collect_validated_bins(packed_df, 2048)
    assert sum(word_counts.values()) / (2048 * len(bins)) > 0.97
    assert all(
        len({texts[piece.doc_id] for piece in pieces}) == len(pieces) for pieces in bins
    )


def test_conflict_constraints_hold_across_shards_with_skewed_cluster(spark):
    rows = [
        (n, ["a", "b", "c", None][n % 4], 1 + n * 7 % 23, 0 if n % 3 == 0 else n // 2)
        for n in range(600)
    ]
    options = {
        "capacity": 50,
        "max_sources": 2,
        "incompatible": [("a", None)],
        "shard_rows": 100,
    }
    packed_df = pack(spark, rows, **options)
    assert collect_sorted(packed_df) == collect_sorted(
        pack(spark, rows, partitions=7, **options)
    )
    assert packed_df.count() == 600
    for pieces in collect_validated_bins(packed_df, 50):
        sources = {piece.source for piece in pieces}
        assert len(sources) <= 2 and sources != {"a", None}
        assert len({rows[piece.doc_id][3] for piece in pieces}) == len(pieces)


def test_many_short_duplicates_need_no_extra_bins(spark):
    rows = [(n, "a", 30, n) for n in range(60)] + [
        (n, "a", 10, -1) for n in range(60, 80)
    ]
    assert len(collect_validated_bins(pack(spark, rows, capacity=100), 100)) == 20


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 25, 1),
        (2, "a", 0, 2),
        (3, "a", None, 3),
        (4, "a", 10, 4),
        *[(None, None, 2, None)] * 2,
    ]
    assert collect_sorted(
        pack(spark, rows, capacity=10),
        "doc_id",
        "copy",
        "start",
        "size",
        "bin_id",
        "offset",
    ) == [
        (None, 0, 0, 2, 3, 5),
        (None, 1, 0, 2, 3, 7),
        (1, 0, 0, 10, 0, 0),
        (1, 0, 10, 10, 1, 0),
        (1, 0, 20, 5, 3, 0),
        (2, 0, 0, 0, None, None),
        (3, 0, 0, 0, None, None),
        (4, 0, 0, 10, 2, 0),
    ]


def pack_texts(spark, rows, capacity):
    docs = add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, source string, text string")
    )
    return ConflictPacker(capacity).pack_texts(docs, F.xxhash64("text"))


def test_pieces_preserve_text_of_edge_case_and_duplicate_rows(
    spark, without_broadcasts
):
    texts = [
        None,
        "",
        " \n" * 9,
        "a b c",
        "a b c d",
        "\t é  b\r\nc 😀 e f\ng ",
        "x" * 500,
        generate_text(1, 1000),
    ]
    rows = [(doc_id, None, text) for doc_id in (1, None) for text in texts] + [
        (2, "a", "v w x y z")
    ] * 400
    expected = Counter(
        (doc_id, 3 * index, len(split_words(chunk)), chunk)
        for doc_id, _, text in rows
        for index, chunk in enumerate(
            re.findall(r"\s*(?:\S+\s*){1,3}", text or "", re.ASCII) or [text]
        )
    )
    assert (
        Counter(
            collect_sorted(
                pack_texts(spark, rows, 3), "doc_id", "start", "size", "text"
            )
        )
        == expected
    )


def test_sequence_pieces_are_ordered_by_offset(spark):
    rows = [(1, "a", "one"), (2, "a", "a b c d e f"), (3, "a", None), (1, "a", "one")]
    assert [
        row[1:] for row in sorted(sequences(pack_texts(spark, rows, 4)).collect())
    ] == [
        (4, [(0, 2, "a b c d ")]),
        (3, [(0, 1, "one"), (1, 2, "e f")]),
        (1, [(0, 1, "one")]),
    ]


def test_handles_empty_input(spark):
    assert pack(spark, []).count() == 0
    assert sequences(pack_texts(spark, [], 4)).count() == 0
