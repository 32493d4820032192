import hashlib
import os
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.periodic_runs import PeriodicRunDetector
from fleetlens.llm.queries import summarize_runs
from fleetlens.llm.recompression import BACKWARD, FORWARD, RunLengthGrammar
from tests.llm.support import make_documents_df, generate_text, split_words
from tests.support import sort_rows, collect_sorted


def brute_force_runs(words, min_length=24, min_repeats=3):
    """Return (start, length, period) for each run by comparing the text with every shift of itself."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, min_repeats * period)
        for start, length in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            span = words[start : start + length]
            if all(
                span[shorter_period:] != span[:-shorter_period]
                for shorter_period in range(1, period)
            ):
                runs.append((start, length, period))
    return sorted(runs)


def brute_force_collapse(doc_id, text, **limits):
    words = split_words(text)
    runs = brute_force_runs(words, **limits)
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return (
        doc_id,
        len(words),
        runs,
        " ".join(
            word for position, word in enumerate(words) if position not in dropped
        ),
    )


def brute_force_summary(doc_id, text):
    _, _, runs, collapsed = brute_force_collapse(doc_id, text)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed)
    ]
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return [rng.choice("ab")]
    pattern = [
        word
        for _ in range(rng.randint(1, 3))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return pattern * rng.randint(1, 6) + pattern[: rng.randrange(len(pattern))]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([[2], [3], [2, 3], [2, 2, 3], [4] * 7, [2, 3] * 5]), max_size=12
    )
)
def test_longest_common_extensions_match_brute_force(parts):
    symbols = [0, *(symbol for part in parts for symbol in part), 1]
    left_positions, right_positions = np.triu_indices(len(symbols), 1)
    grammar = RunLengthGrammar(np.array(symbols))
    for direction, step in ((FORWARD, 1), (BACKWARD, -1)):
        expected = [
            len(os.path.commonprefix([symbols[i::step], symbols[j::step]]))
            for i, j in zip(left_positions, right_positions)
        ]
        assert (
            grammar.extensions(left_positions, right_positions, direction).tolist()
            == expected
        )


@pytest.mark.parametrize(
    "limits",
    [{}, {"min_length": 2, "min_repeats": 2}, {"min_length": 7, "min_repeats": 4}],
)
def test_nested_and_overlapping_runs_match_brute_force(spark, limits):
    rows = [
        (seed, " ".join(generate_nested_repeats(random.Random(seed), 3)))
        for seed in range(300)
    ]
    expected = [brute_force_collapse(*row, **limits) for row in rows]
    assert (
        collect_sorted(
            PeriodicRunDetector(**limits).collapse(make_documents_df(spark, rows))
        )
        == expected
    )
    assert max(len(row[2]) for row in expected) > 3


def test_corpus_summary_matches_brute_force(spark, corpus_texts):
    expected = [brute_force_summary(*row) for row in corpus_texts]
    assert collect_sorted(
        summarize_runs(make_documents_df(spark, corpus_texts))
    ) == sort_rows(expected)
    assert any(row[1] for row in expected)


def test_run_thresholds_and_tie_breaking(spark):
    pattern = "a b c d e f g h i "
    texts = [
        "x " * 23,
        "x " * 24,
        pattern * 3,
        (pattern * 3)[2:],
        "x " * 24 + "y z " * 24,
        "x y " * 24 + "x " + "z " * 25,
    ]
    summary = summarize_runs(make_documents_df(spark, enumerate(texts)))
    assert [row[1:6] for row in collect_sorted(summary)] == [
        (0, None, None, None, None),
        (1, 0, 24, 1, 24_000),
        (1, 0, 27, 9, 3000),
        (0, None, None, None, None),
        (2, 0, 24, 1, 24_000),
        (2, 49, 25, 1, 25_000),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, "é\0 " * 30),
        *[(4, "x " * 12)] * 2,
        (5, "X x\xa0x\r\n" * 12),
    ]
    expected = sort_rows(brute_force_collapse(*row) for row in rows)
    assert (
        collect_sorted(
            PeriodicRunDetector().collapse(make_documents_df(spark, rows).coalesce(1))
        )
        == expected
    )
    assert (
        collect_sorted(PeriodicRunDetector().collapse(make_documents_df(spark, rows)))
        == expected
    )


def test_handles_long_texts_and_long_periods(spark):
    pattern = generate_text(1, 70_000)
    rows = [(1, "la " * 400_000), (2, f"start {pattern} {pattern} {pattern} end")]
    assert collect_sorted(
        PeriodicRunDetector().collapse(make_documents_df(spark, rows))
    ) == [
        (1, 400_000, [(0, 400_000, 1)], "la"),
        (2, 210_002, [(1, 210_000, 70_000)], f"start {pattern} end"),
    ]


def test_handles_empty_input(spark):
    assert summarize_runs(make_documents_df(spark, [])).collect() == []
