"""Format conversations for training with any chat template, and compute their loss masks.

A template is an opaque function from a list of turns to a string. Rendering successive prefixes of a conversation
gives the output that each turn appends. Rendering a turn twice more, with two different placeholder texts, locates
its content within that output. If a rendering does not start with the previous one, the template rewrites history:
the model would be trained on context that it never sees at inference time, so the text is flagged and gets no spans.

A template always receives prefixes that start at the first turn, unless it declares a lookback via
:func:`with_lookback`. Only then are long conversations split into segments and rendered in parallel, each with the
last turns of the previous segment as context.
"""

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tasks import map_records
from fleetlens.operators.frames import union_by_name
from fleetlens.operators.joins import NullSafeLookup, join_lookups
from fleetlens.operators.ordering import numbered
from fleetlens.storage.scratch import materialize

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_SEGMENTS_SCHEMA = (
    "conv_id long, segment long, is_whole boolean, text string, rewrites_history boolean, "
    "turns array<struct<start: long, text_start: long, text_end: long, end: long, loss: boolean>>"
)
_DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 256

# Control strings of the marked template, mapped to the escape sequences that replace them in a role or text.
_ESCAPES = {"\\": r"\\", "###": r"\h", "</turn>": r"\e", ":": r"\c"}
_CONTROL_IN_TEXT = re.compile(r"\\|###|</turn>")
_CONTROL_IN_ROLE = re.compile(r"\\|###|</turn>|:")
_MARKED_TURN_PATTERN = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.DOTALL)


def with_lookback(turns: int) -> Callable[[Template], Template]:
    """Declare that what a template appends or modifies for a turn depends on at most ``turns`` preceding turns."""

    def decorator(template: Template) -> Template:
        template.look_back = turns
        return template

    return decorator


@with_lookback(0)
def marked_template(turns: Sequence[Turn]) -> str:
    """Render each turn as ``### role: text</turn>`` and a newline, with escaping to prevent delimiter injection."""
    return "".join(
        f"### {_CONTROL_IN_ROLE.sub(_escape, role)}: {_CONTROL_IN_TEXT.sub(_escape, text)}</turn>\n"
        for role, text in turns
    )


def parse_marked_turns(formatted: str) -> list[Turn]:
    """Parse the output of :func:`marked_template` back into turns."""
    return [
        (unescape(role), unescape(text))
        for role, text in _MARKED_TURN_PATTERN.findall(formatted)
    ]


def unescape(escaped: str) -> str:
    """Reverse the escaping that :func:`marked_template` applies to a role or text."""
    escape_to_control = {escape: control for control, escape in _ESCAPES.items()}
    return re.sub(r"\\.", lambda match: escape_to_control[match[0]], escaped)


def _escape(control: re.Match) -> str:
    return _ESCAPES[control[0]]


class TurnSpan(NamedTuple):
    """Code point offsets of a turn in the rendered text, with and without its delimiters. Ends are exclusive."""

    start: int
    text_start: int
    text_end: int
    end: int


def locate_turns(
    template: Template, turns: Sequence[Turn], context: Sequence[Turn] = ()
) -> tuple[str, list[TurnSpan] | None]:
    """Return the text that ``turns`` append to the rendered ``context``, and the span of each turn.

    The spans are ``None`` if the template rewrites history.
    """
    history = list(context)
    spans = []
    rewrites_history = False
    context_text = previous = template(history) if history else ""
    for role, text in turns:
        current = template([*history, (role, text)])
        rewrites_history |= not current.startswith(previous)
        probe_a, probe_b = (
            template([*history, (role, placeholder)])[len(previous) :]
            for placeholder in "ab"
        )
        appended = current[len(previous) :]
        prefix_len = len(os.path.commonprefix([probe_a, probe_b, appended]))
        suffix_len = len(
            os.path.commonprefix(
                [output[prefix_len:][::-1] for output in (probe_a, probe_b, appended)]
            )
        )
        start = len(previous) - len(context_text)
        end = len(current) - len(context_text)
        spans.append(TurnSpan(start, start + prefix_len, end - suffix_len, end))
        history.append((role, text))
        previous = current
    if rewrites_history:
        return previous[len(os.path.commonprefix([context_text, previous])) :], None
    return previous[len(context_text) :], spans


def format_conversations(
    conversations: DataFrame,
    template: Template = marked_template,
    loss_roles: Iterable[str] = ("assistant",),
    segment_turns: int = 32,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``segment``, ``is_whole`` (the conversation has a single segment), ``text``,
    ``rewrites_history`` and ``turns``, which holds each turn's :class:`TurnSpan` in that text and a ``loss`` flag.
    Concatenating a conversation's texts in segment order gives its full rendering.

    If the template declares no lookback, each conversation is rendered in a single task, at a cost quadratic in its
    number of turns. Otherwise it is split into segments of ``segment_turns`` turns, by position rather than by the
    value of ``turn``.

    Null roles and texts are treated as empty strings. Null turns sort last, ties are broken by role and text, and
    duplicate rows are separate turns. Rows with a null id form one conversation. Long texts are not truncated, other
    columns are ignored, and empty input produces no rows.
    """
    turns = conversations.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(bigint(turn), {2**63 - 1}) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    rows = turns.selectExpr("*", "0L AS segment", "true AS is_own", "true AS is_whole")
    if (lookback := getattr(template, "look_back", None)) is not None:
        # Use one context turn even with zero lookback, so that later segments do not repeat the template's preamble.
        if (context_turns := max(lookback, 1)) > segment_turns:
            raise ValueError(
                "a segment needs at least one turn, and as many as the template looks back"
            )
        turn_counts = turns.groupBy("conv_id").count()
        long_convs = NullSafeLookup(
            materialize(turn_counts.filter(F.col("count") > segment_turns)), "conv_id"
        )
        segments = _assign_segments(
            join_lookups(turns, long_convs, how="left_semi"),
            segment_turns,
            context_turns,
        )
        rows = union_by_name(
            [join_lookups(rows, long_convs, how="left_anti"), segments]
        )
    render = partial(_render_segment, template, frozenset(loss_roles))
    return _stream_groups(
        rows,
        ["conv_id", "segment"],
        ["is_own", "turn", "role", "text"],
        render,
        _SEGMENTS_SCHEMA,
    )


def _assign_segments(
    turns: DataFrame, segment_turns: int, context_turns: int
) -> DataFrame:
    """Assign each turn to a ``segment``, and copy each segment's last turns into the next one as context.

    The sort is distributed, so no single task has to sort all turns.
    """
    # Duplicate rows are interchangeable, so the source partition id is a safe tiebreaker.
    ranked = numbered(
        turns.withColumn("origin", F.spark_partition_id()),
        [*turns.columns, "origin"],
        "place",
    )
    bounds = materialize(
        ranked.groupBy("conv_id").agg(
            F.min("place").alias("first"), F.max("place").alias("last")
        )
    )
    own_segment, last_segment = (
        f"(least(place + {offset}, last) - first) div {segment_turns}"
        for offset in (0, context_turns)
    )
    return (
        join_lookups(ranked, NullSafeLookup(bounds, "conv_id"))
        .withColumn(
            "segment", F.expr(f"explode(sequence({own_segment}, {last_segment}))")
        )
        .selectExpr(
            *turns.columns,
            "segment",
            f"segment = {own_segment} AS is_own",
            "false AS is_whole",
        )
    )


def _render_segment(
    template: Template, loss_roles: frozenset[str], rows: Iterator[dict]
) -> Iterator[dict]:
    context, turns = [], []
    for row in rows:
        (turns if row["is_own"] else context).append((row["role"], row["text"]))
    text, spans = locate_turns(template, turns, context)
    yield {
        "is_whole": row["is_whole"],
        "text": text,
        "rewrites_history": spans is None,
        "turns": spans
        and [(*span, role in loss_roles) for span, (role, _) in zip(spans, turns)],
    }


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Compute checksums for each conversation using only its :func:`marked_template` text and its loss mask.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text and newline),
    ``loss_chars`` and ``loss_sha256`` (over all unescaped text selected by the mask) and ``formatted_chars``. If any
    segment rewrites history, the conversation has no mask and both loss columns are null. Rows with a null id form
    one conversation.

    Single-segment conversations are hashed before the shuffle. Partial SHA-256 digests cannot be merged, so the
    segments of a longer conversation are shuffled to one task, which streams through them.
    """

    def digest_before_shuffle(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield (
                {"conv_id": row["conv_id"], **_compute_digests([row])}
                if row["is_whole"]
                else row
            )

    def digest_group(rows: Iterator[dict]) -> Iterator[dict]:
        first = next(rows)
        yield first if first["text"] is None else _compute_digests(chain([first], rows))

    partly_digested = map_records(
        segments,
        digest_before_shuffle,
        f"{_SEGMENTS_SCHEMA}, {_DIGESTS_SCHEMA}",
        _ROWS_PER_BATCH,
    )
    return _stream_groups(
        partly_digested,
        ["conv_id"],
        ["segment"],
        digest_group,
        f"conv_id long, {_DIGESTS_SCHEMA}",
    )


def _compute_digests(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    rewrites_history = False
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for segment in segments:
        turns, spans = parse_marked_turns(segment["text"]), segment["turns"] or []
        rewrites_history |= segment["rewrites_history"]
        loss_parts = (
            segment["text"][span["text_start"] : span["text_end"]]
            for span in spans
            if span["loss"]
        )
        loss_text = "".join(map(unescape, loss_parts))
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        for name, items in zip(totals, (turns, loss_text, segment["text"])):
            totals[name] += len(items)
    digests = totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return (
        digests | {"loss_chars": None, "loss_sha256": None}
        if rewrites_history
        else digests
    )


def _stream_groups(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    reducer: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows through ``reducer`` without buffering them, and add the keys to its output."""

    def reduce_groups(rows: Iterator[dict]) -> Iterator[dict]:
        groups = groupby(rows, lambda row: {name: row[name] for name in keys})
        return (key | result for key, group in groups for result in reducer(group))

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_records(sorted_df, reduce_groups, schema, _ROWS_PER_BATCH)
