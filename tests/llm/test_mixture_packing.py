import os
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.mixture_packing import DeficitRoundRobin, MixturePacker, Queues
from fleetlens.llm.queries import (
    EOS_TOKEN_ID,
    VOCABULARY_FILE,
    VOCABULARY_DIR_ENV_VAR,
    mixed_windows,
)
from fleetlens.llm.tokens import Tokenizer
from fleetlens.operators.frames import create_literal_df
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import get_physical_plan, collect_sorted


def get_vocabulary_path(name=VOCABULARY_FILE):
    return Path(os.environ[VOCABULARY_DIR_ENV_VAR]) / name


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(get_vocabulary_path(), EOS_TOKEN_ID, by_word=True)


@pytest.fixture(scope="module")
def plain_tokenizer():
    return tokenizers.Tokenizer.from_file(str(get_vocabulary_path()))


def reference_token_ids(texts, name=VOCABULARY_FILE):
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(get_vocabulary_path(name)))
    return [
        [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        for text in texts
    ]


def make_documents_df(spark, rows):
    return add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, source string, text string")
    )


def brute_force_schedule(sizes, weights, window):
    """Return the queue index of each token by simulating every deficit round robin round sequentially."""
    remaining = list(sizes)
    deficits = [Fraction(0)] * len(sizes)
    stream = []
    while any(remaining):
        for queue, weight in enumerate(weights):
            deficits[queue] += Fraction(window * weight, sum(weights))
            while deficits[queue] >= 1 and remaining[queue]:
                stream.append(queue)
                deficits[queue] -= 1
                remaining[queue] -= 1
    return stream


def count_source_tokens_by_window(pieces):
    """Count the tokens per source in each sequence, asserting that its pieces are contiguous."""
    windows = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == windows[piece.sequence_id].total() and piece.length > 0
        windows[piece.sequence_id][piece.source] += piece.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 30)), min_size=1, max_size=5),
    st.integers(1, 16),
)
def test_scheduler_started_at_any_position_matches_sequential_schedule(
    queue_specs, window
):
    sizes, weights = zip(*queue_specs)
    stream = brute_force_schedule(sizes, weights, window)
    queues = Queues(list(sizes), [window * weight for weight in weights], sum(weights))
    for position, queue in enumerate(stream):
        assert queues.position(queue, stream[:position].count(queue)) == position
        scheduler = DeficitRoundRobin(queues, position)
        for end in (position + window, position + 2 * window):
            assert scheduler.fill(window) == [
                stream[:end].count(index) for index in range(len(sizes))
            ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 30)), min_size=1, max_size=5),
    st.data(),
)
def test_unsorted_tokens_map_to_correct_stream_segments(queue_specs, data):
    sizes, weights = zip(*queue_specs)
    window = data.draw(st.integers(1, 16))
    segment_size = data.draw(st.integers(1, 50))
    stream = np.array(brute_force_schedule(sizes, weights, window))
    queues = Queues(list(sizes), [window * weight for weight in weights], sum(weights))
    for queue, size in enumerate(sizes):
        tokens = np.array(data.draw(st.lists(st.integers(0, size - 1), min_size=1)))
        expected = np.flatnonzero(stream == queue)[tokens] // segment_size
        assert (
            queues.stretches(queue, tokens, segment_size).tolist() == expected.tolist()
        )


def test_stream_segments_are_exact_when_credits_overflow_int64():
    sizes = [3 * 10**13, 10**13 + 7, 12345]
    queues = Queues(sizes, [4096 * size for size in sizes], sum(sizes))
    tokens = 10**13 - 40_000 * np.arange(500)
    expected = [queues.position(1, token) // 2**22 for token in tokens.tolist()]
    assert (
        queues.stretches(1, tokens, 2**22).tolist() == expected
        and len(set(expected)) > 15
    )


def test_each_task_uses_at_most_one_python_worker(spark, tokenizer):
    """Python workers are reused, so every worker an executor starts eventually holds a tokenizer in memory."""
    plan = get_physical_plan(
        MixturePacker().pack(
            make_documents_df(spark, [(1, "web", "some words")]), tokenizer
        )
    )
    assert (
        "EvalPython" not in plan
        and max(stage.count("MapInArrow") for stage in plan.split("Exchange")) == 1
    )


def test_corpus_is_fully_packed_and_windows_match_source_proportions(
    spark, corpus, corpus_texts
):
    pieces = mixed_windows(spark, corpus).collect()
    doc_ids, texts = zip(*corpus_texts)
    ids_by_doc = dict(zip(doc_ids, reference_token_ids(texts)))
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            packed_counts[piece.doc_id],
            zlib.crc32(token_ids),
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }

    *full_windows, last_window = count_source_tokens_by_window(pieces)
    totals = sum(full_windows, last_window)
    assert {window.total() for window in full_windows} == {
        4096
    } and last_window.total() <= 4096
    deviations = [
        abs(window[source] - 4096 * size / totals.total())
        for window in full_windows
        for source, size in totals.items()
    ]
    assert max(deviations) <= len(totals) and np.mean(deviations) < 1


@pytest.mark.parametrize("windows_per_task", [1, 7, 1000])
def test_weights_apply_until_queue_is_exhausted_regardless_of_task_size(
    spark, tokenizer, windows_per_task
):
    rows = [
        (
            doc_id,
            ["web", "web", "code", None, "news"][doc_id % 5],
            generate_text(doc_id, doc_id),
        )
        for doc_id in range(60)
    ]
    weights = {"code": 7, None: 3, "web": 2, "news": 1}
    sizes = Counter()
    for (_, source, _), ids in zip(
        rows, reference_token_ids(text for *_, text in rows)
    ):
        sizes[source] += len(ids)
    stream = [
        list(weights)[queue]
        for queue in brute_force_schedule(
            list(map(sizes.get, weights)), [7, 3, 2, 1], 50
        )
    ]

    packer = MixturePacker(
        50,
        {"code": 7, None: 3, "web": 2, "absent": 9},
        windows_per_task=windows_per_task,
    )
    windows = count_source_tokens_by_window(
        packer.pack(make_documents_df(spark, rows), tokenizer).collect()
    )
    assert windows == [
        Counter(stream[start : start + 50]) for start in range(0, len(stream), 50)
    ]


def test_small_sources_share_a_queue_regardless_of_partitioning(
    spark, tokenizer, without_broadcasts
):
    docs = make_documents_df(
        spark,
        [
            (doc_id, f"site {doc_id % 2 and doc_id}", generate_text(doc_id, 20))
            for doc_id in range(80)
        ],
    )
    pieces = MixturePacker(64, max_queues=1).pack(docs.coalesce(1), tokenizer).collect()
    repartitioned_df = MixturePacker(64, max_queues=1, windows_per_task=3).pack(
        docs.repartition(5), tokenizer
    )
    assert (
        collect_sorted(repartitioned_df) == sorted(pieces)
        and len({piece.source for piece in pieces}) == 41
    )
    assert all(
        30 <= window["site 0"] <= 34 and len(window) <= 3
        for window in count_source_tokens_by_window(pieces)[:-1]
    )


def test_duplicate_rows_are_spread_across_windows_regardless_of_partitioning(
    spark, tokenizer
):
    docs = make_documents_df(
        spark, [(i % 3 and i, "web", "the same words") for i in range(900)]
    )
    pieces, repartitioned_pieces = (
        collect_sorted(MixturePacker(400).pack(docs.repartition(n), tokenizer))
        for n in (1, 5)
    )
    duplicate_counts = Counter(
        sequence_id for doc_id, *_, sequence_id, _, _ in pieces if doc_id == 0
    )
    assert (
        pieces == repartitioned_pieces
        and duplicate_counts.total() == 300
        and len(duplicate_counts) == 9
        and max(duplicate_counts.values()) < 50
    )


def test_edge_case_rows_are_fully_packed_into_padded_sequences(spark, tokenizer):
    rows = [
        (1, None, None),
        (2, "a", ""),
        (None, "a", "no id"),
        *[(3, "b", "twice")] * 2,
        (4, "b", generate_text(4, 200_000)),
    ]
    packer = MixturePacker()
    pieces = packer.pack(make_documents_df(spark, rows), tokenizer)
    actual = defaultdict(list)
    expected = defaultdict(list)
    for doc_id, start, ids in collect_sorted(pieces, "doc_id", "start", "ids"):
        actual[doc_id] += np.frombuffer(ids, "<u4").tolist()
    for (doc_id, *_), ids in zip(rows, reference_token_ids(text for *_, text in rows)):
        expected[doc_id] += ids
    assert actual == expected

    stream = b"".join(
        ids for *_, ids in collect_sorted(pieces, "sequence_id", "offset", "ids")
    )
    sequences = [
        ids
        for _, ids in collect_sorted(
            packer.sequences(pieces, pad_id=7), "sequence_id", "ids"
        )
    ]
    assert b"".join(sequences) == stream + b"\7\0\0\0" * (-len(stream) // 4 % 4096)
    assert set(map(len, sequences)) == {4 * 4096}


def test_power_of_two_length_sequence_is_not_padded(spark, tokenizer):
    packer = MixturePacker()
    pieces = packer.pack(
        make_documents_df(spark, [(1, "a", ""), (2, "a", "")]), tokenizer
    )
    assert collect_sorted(packer.sequences(pieces)) == [(0, 2, [0, 1], b"\2\0\0\0" * 2)]


@pytest.mark.parametrize(
    "name, by_word", [(VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_match_reference_tokenizer(spark, name, by_word):
    parts = [
        *"a Σ İ 's ' . , ., 12 é 😀 <|endoftext|> <| ß 中".split(),
        *" \n\t\xa0 ́\x1c\x85\0",
    ]
    texts = [
        "".join(random.Random(seed).choices(parts, k=seed % 40)) for seed in range(2000)
    ]
    docs = make_documents_df(
        spark, [(doc_id, None, text) for doc_id, text in enumerate(texts)]
    )
    encoded = collect_sorted(
        docs.select(
            "doc_id",
            Tokenizer(get_vocabulary_path(name), EOS_TOKEN_ID, by_word).ids("text"),
        )
    )
    assert [
        np.frombuffer(ids, "<u2").tolist() for _, ids in encoded
    ] == reference_token_ids(texts, name)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(categories=["L"]), max_size=4)
        | st.sampled_from(["İs", "a1", "\xa0"])
    )
)
def test_batched_word_encoding_matches_reference_tokenizer_for_any_script(
    tokenizer, plain_tokenizer, words
):
    encoded = tokenizer._encode(pa.array(["", *words], pa.binary())).to_pylist()[1:]
    expected = [
        [*plain_tokenizer.encode(word, add_special_tokens=False).ids, EOS_TOKEN_ID]
        for word in words
    ]
    assert [
        np.frombuffer(ids, tokenizer.id_type).tolist() for ids in encoded
    ] == expected


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    misconfigured_tokenizer = Tokenizer(
        get_vocabulary_path("byte_bpe_50k.json"), EOS_TOKEN_ID, by_word=True
    )
    with pytest.raises(Exception, match="turn by_word off"):
        make_documents_df(spark, [(1, None, "two words")]).select(
            misconfigured_tokenizer.ids("text")
        ).collect()


def test_handles_empty_input(spark, tokenizer):
    assert (
        MixturePacker()
        .sequences(MixturePacker().pack(make_documents_df(spark, []), tokenizer))
        .collect()
        == []
    )
