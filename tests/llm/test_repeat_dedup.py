import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.queries import repeat_groups, repeated_passages
from fleetlens.llm.repeat_dedup import RepeatDedup
from fleetlens.llm.suffix_array import find_maximal_repeats
from fleetlens.storage import scratch
from tests.llm.support import make_documents_df, replace_random_words, generate_text
from tests.support import sort_rows, collect_sorted


def brute_force_removal(rows, length):
    """Yield (doc_id, byte count, removed spans, remaining bytes) per row, tracking every byte window in a set."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                keep_mask[start : start + length] = bytes(length)
            seen.add(data[start : start + length])
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\0+", keep_mask)
        ], bytes(compress(data, keep_mask))


def run_repeat_removal(spark, rows, **options):
    result_rows = (
        RepeatDedup(**options).remove(make_documents_df(spark, rows)).collect()
    )
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([b"abab", b"aaaa", b"a\0c"]), max_size=8),
            st.integers(1, 2),
        )
    )
)
def test_find_maximal_repeats_matches_brute_force(drawn):
    strings, copy_counts = zip(
        (b"abababab", 1),
        *((b"abab" + b"".join(parts) + b"aaaa", count) for parts, count in drawn),
    )
    occurrences_by_substring = defaultdict(list)
    for string_index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 8, len(string) + 1):
                adjacent_bytes = string[start - 1 : start] if start else b"", string[
                    end : end + 1
                ]
                occurrences_by_substring[string[start:end]] += [
                    (string_index, start, adjacent_bytes)
                ] * copy_counts[string_index]
    expected = [
        (len(substring), sorted({occurrence[:2] for occurrence in occurrences}))
        for substring, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and all(
            b"" in side or len(set(side)) > 1
            for side in zip(*(occurrence[2] for occurrence in occurrences))
        )
    ]
    actual = [
        (
            batch.lengths[group_start],
            sorted(
                zip(
                    batch.strings[group_start:group_end],
                    batch.offsets[group_start:group_end],
                )
            ),
        )
        for batch in find_maximal_repeats(pa.array(strings), np.array(copy_counts), 8)
        for group_start, group_end in pairwise(batch.bounds)
    ]
    assert sorted(actual) == sorted(expected)


def test_corpus_repeat_removal_matches_brute_force(spark, corpus, corpus_texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force_removal(
            corpus_texts, 100
        )
    ]
    assert collect_sorted(repeated_passages(spark, corpus)) == expected


def test_handles_length_boundaries_overlaps_and_long_texts(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=100))
    long_text = generate_text(2, 60_000)
    texts = [
        None,
        "",
        passage,
        f"<{passage}>",
        passage[:99] + "!",
        passage[:50],
        passage[50:],
        "a" * 101,
        "é" * 60,
    ]
    rows = list(
        enumerate(
            [
                *texts,
                "b" * 300_000,
                "ab " * 500,
                long_text,
                long_text[1000:] + long_text[:2000],
            ],
            -3,
        )
    )
    assert run_repeat_removal(spark, rows) == list(brute_force_removal(rows, 100))


@pytest.mark.parametrize("length", [12, 100])
def test_skewed_anchors_are_split_without_missing_repeats(
    spark, without_broadcasts, length
):
    shared_line = generate_text(0, length // 8)
    base_text = generate_text(1, 80)
    texts_with_shared_line = [
        f"{generate_text(seed % 40, 20)} {shared_line} {generate_text(seed % 7, 20)}"
        for seed in range(120)
    ]
    rows = list(
        enumerate(
            texts_with_shared_line
            + [replace_random_words(base_text, seed, seed % 3) for seed in range(60)]
        )
    )
    assert run_repeat_removal(spark, rows, min_length=length, bucket_rows=3) == list(
        brute_force_removal(rows, length)
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_pass_through(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=150))
    unchanged = (150, [], text.encode())
    fully_removed = (150, [(0, 150)], b"")
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text)]
    assert run_repeat_removal(spark, rows) == [
        (None, *unchanged),
        (1, *unchanged),
        (1, *unchanged),
        (2, *fully_removed),
        (2, *fully_removed),
    ]


@pytest.mark.parametrize("bucket_rows", [1, 100])
def test_group_lists_all_occurrences_of_passage_at_full_length(spark, bucket_rows):
    rng = random.Random(3)
    passage, *fillers = (
        "".join(rng.choices("abcdefgh", k=length))
        for length in (700, 120, 130, 140, 150)
    )
    rows = [
        (1, f"{fillers[0]}1{passage}2"),
        (2, f"{passage}3{fillers[1]}4{passage}"),
        (3, f"5{passage}6{fillers[2]}"),
    ]
    groups_df = RepeatDedup(bucket_rows=bucket_rows).groups(
        make_documents_df(spark, [*rows, (4, fillers[3]), (4, fillers[3])])
    )
    assert collect_sorted(groups_df) == [
        (1, 121, 700, *occurrence)
        for occurrence in [(1, 121), (2, 0), (2, 832), (3, 1)]
    ]


def test_handles_empty_table(spark):
    assert run_repeat_removal(spark, []) == []
    assert RepeatDedup().groups(make_documents_df(spark, [])).collect() == []


def brute_force_repeat_groups(rows, length):
    """Yield the occurrences of each maximal repeat by extending every repeated window one byte at a time.

    A repeat is maximal when its occurrences differ in both the preceding and the following byte.
    """
    texts = {
        doc_id: (text or "").encode() for doc_id, text in rows if doc_id is not None
    }
    occurrences_by_window = defaultdict(list)
    for doc_id, data in sorted(texts.items()):
        for start in range(len(data) - length + 1):
            occurrences_by_window[data[start : start + length]].append((doc_id, start))

    def group_by_byte(occurrences, offset):
        groups = defaultdict(list)
        for doc_id, start in occurrences:
            in_bounds = 0 <= start + offset < len(texts[doc_id])
            groups[
                texts[doc_id][start + offset] if in_bounds else (doc_id, start)
            ].append((doc_id, start))
        return list(groups.values())

    stack = [(occurrences, length) for occurrences in occurrences_by_window.values()]
    while stack:
        occurrences, repeat_length = stack.pop()
        if len(group_by_byte(occurrences, -1)) > 1:
            stack += (
                extensions := [
                    (group, repeat_length + 1)
                    for group in group_by_byte(occurrences, repeat_length)
                ]
            )
            yield from (
                (*occurrences[0], repeat_length, *occurrence)
                for occurrence in occurrences
                if len(extensions) > 1
            )


@pytest.mark.parametrize("length, bucket_rows", [(100, 100), (12, 3)])
def test_groups_match_brute_force_for_nested_overlapping_and_periodic_passages(
    spark, length, bucket_rows
):
    passage = generate_text(1, 900)
    base_text = generate_text(2, 80)
    nested_texts = [
        f"<{passage}>",
        f"({passage})",
        passage[400:800],
        passage[:3000],
        passage[2000:],
        passage[400:800],
    ]
    rows = list(
        enumerate(
            [
                *nested_texts,
                *(replace_random_words(base_text, seed, 2) for seed in range(8)),
                "ab " * 90,
                "é" * 70,
                None,
                "",
            ]
        )
    )
    rows += [rows[0], (None, passage)]
    groups_df = RepeatDedup(length, bucket_rows).groups(make_documents_df(spark, rows))
    assert collect_sorted(groups_df) == sorted(brute_force_repeat_groups(rows, length))


def test_corpus_repeat_groups_match_brute_force(spark, corpus, corpus_texts):
    expected = Counter(row[:3] for row in brute_force_repeat_groups(corpus_texts, 100))
    assert collect_sorted(repeat_groups(spark, corpus)) == sorted(
        (*repeat, count) for repeat, count in expected.items()
    )


def test_repeat_count_is_bounded_by_byte_count_for_long_and_periodic_texts(spark):
    long_text = generate_text(1, 30_000)
    repeats_df = RepeatDedup().repeats(
        make_documents_df(
            spark, [(1, "b" * 20_000), (2, long_text), (3, f"<{long_text}>")]
        )
    )
    assert collect_sorted(repeats_df) == [
        *((1, 0, n, 20_001 - n) for n in range(100, 20_000)),
        (2, 0, len(long_text.encode()), 2),
    ]


def test_interior_fragments_of_duplicate_text_are_not_materialized(spark, monkeypatch):
    row_counts, original_store = [], scratch._store

    def store_and_count(*args):
        stored_df = original_store(*args)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_count)
    text = generate_text(5, 20_000)
    repeats_df = RepeatDedup().repeats(
        make_documents_df(spark, [(doc_id, text) for doc_id in (1, 2, 3, 3)])
    )
    assert collect_sorted(repeats_df) == [(1, 0, len(text.encode()), 3)]
    assert max(row_counts) < 20
