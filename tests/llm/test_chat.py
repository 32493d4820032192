"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.chat import (
    format_conversations,
    locate_turns,
    with_lookback,
    marked_template,
    parse_marked_turns,
    digest_conversations,
    unescape,
)
from fleetlens.operators.frames import create_literal_df
from tests.llm.support import add_conflicting_columns
from tests.support import sort_rows, collect_sorted

SPECIAL_CHAR_TEXT = st.lists(
    st.sampled_from(["\\", "#", "###", "</turn>", "<", "h", "a", "b", ": ", "\n", "😀"])
).map("".join)


def make_conversations_df(spark, rows):
    return add_conflicting_columns(
        create_literal_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return (
        conv_id,
        len(turns),
        transcript_sha256,
        len(loss_text),
        loss_sha256,
        len(marked_template(turns)),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=1, max_size=5)
)
def test_turns_round_trip_with_correct_spans(turns):
    text, spans = locate_turns(marked_template, turns)
    assert parse_marked_turns(text) == turns
    assert text.count("</turn>") == text.count("###") == len(turns)
    assert [unescape(text[span.text_start : span.text_end]) for span in spans] == [
        content for _, content in turns
    ]
    assert [text[span.start : span.end] for span in spans] == [
        marked_template([turn]) for turn in turns
    ]


def test_templates_that_rewrite_history_are_flagged(spark):
    def strip_reasoning_template(turns):
        return (
            "".join(f"{role}> {text.rpartition('|')[2]}\n" for role, text in turns[:-1])
            + "%s> %s\n" % turns[-1]
        )

    rows = [
        (1, 0, "assistant", "thinking|yes"),
        (1, 1, "user", "ok"),
        (2, 0, "user", "hi"),
        (2, 1, "assistant", "no"),
    ]
    formatted = format_conversations(
        make_conversations_df(spark, rows), strip_reasoning_template
    )
    assert collect_sorted(
        formatted.selectExpr("conv_id", "text", "rewrites_history", "turns IS NULL")
    ) == [
        (1, "assistant> yes\nuser> ok\n", True, True),
        (2, "user> hi\nassistant> no\n", False, False),
    ]
    assert collect_sorted(digest_conversations(formatted), "conv_id", "loss_chars") == [
        (1, None),
        (2, 2),
    ]


@pytest.mark.parametrize(
    "kind, rewrites", [("numbering", False), ("alternating", False), ("last 40", True)]
)
def test_opaque_template_receives_full_prefixes_regardless_of_turn_count_and_numbering(
    spark, kind, rewrites
):
    def template(turns):
        if kind == "alternating":
            assert [role for role, _ in turns] == [
                "system",
                *["user", "assistant"] * 50,
            ][: len(turns)]
        lines = [
            f"[Exchange {i // 2 + 1}] {role}: {text}\n"
            for i, (role, text) in enumerate(turns)
        ]
        return "".join(lines[-40:] if kind == "last 40" else lines)

    turns = [
        (role, f"text {i}")
        for i, role in enumerate(["system", *["user", "assistant"] * 50])
    ]
    rows = [
        (stride, stride * i, *turn)
        for stride in (1, 100)
        for i, turn in enumerate(turns)
    ]
    formatted = format_conversations(make_conversations_df(spark, rows), template)
    expected = [(stride, template(turns), rewrites) for stride in (1, 100)]
    assert collect_sorted(formatted, "conv_id", "text", "rewrites_history") == expected


def test_concatenated_segments_match_full_rendering(spark):
    @with_lookback(2)
    def lookback_template(turns):
        roles = ["start", "start", *(role for role, _ in turns)]
        return "<s>" + "".join(
            f"[{'>'.join(roles[n : n + 3])}]{text};"
            for n, (_, text) in enumerate(turns)
        )

    turn_numbers = [*range(-10, 40), 100, 200, 300, *[400] * 20, 10**15]
    turns = [
        ("user" if n % 3 or number == 400 else "assistant", f"text {n:03}")
        for n, number in enumerate(turn_numbers)
    ]
    turns_df = make_conversations_df(
        spark, [(1, number, *turn) for number, turn in zip(turn_numbers, turns)]
    ).repartition(4)
    segments = (
        format_conversations(turns_df, lookback_template, segment_turns=8)
        .orderBy("segment")
        .collect()
    )
    assert [len(segment.turns) for segment in segments] == [8] * 9 + [2]
    assert "".join(segment.text for segment in segments) == lookback_template(turns)
    loss_texts = [
        row.text[turn.text_start : turn.text_end]
        for row in segments
        for turn in row.turns
        if turn.loss
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "</turn>é" * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [
        *[(None, 5, "assistant", "twice")] * 2,
        (2, 0, "assistant", long_text),
        (2, 1, "assistant", None),
    ]
    assert collect_sorted(
        digest_conversations(format_conversations(make_conversations_df(spark, rows)))
    ) == sort_rows(
        [
            expected_digests(
                1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
            ),
            expected_digests(None, [("assistant", "twice")] * 2),
            expected_digests(2, [("assistant", long_text), ("assistant", "")]),
        ]
    )


def test_handles_empty_input(spark):
    assert (
        digest_conversations(
            format_conversations(make_conversations_df(spark, []))
        ).count()
        == 0
    )


def test_digests_match_for_single_and_multi_segment_conversations(
    spark, without_broadcasts
):
    turn_numbers = {
        1: range(4),
        2: range(5),
        3: [0] * 4,
        4: [0] * 5,
        5: [3, 4],
        6: range(300),
        None: range(9),
    }
    turns = {
        conv_id: [
            (number, "assistant", f"text {i}") for i, number in enumerate(numbers)
        ]
        for conv_id, numbers in turn_numbers.items()
    }
    turns_df = make_conversations_df(
        spark, [(conv_id, *turn) for conv_id in turns for turn in turns[conv_id]]
    )
    segments = format_conversations(turns_df, segment_turns=4)
    assert collect_sorted(segments.filter("is_whole"), "conv_id") == [(1,), (3,), (5,)]
    assert collect_sorted(digest_conversations(segments)) == sort_rows(
        expected_digests(key, [turn[1:] for turn in turns[key]]) for key in turns
    )
