"""Detect credentials in text, including those that are only recognizable from a combination of parts.

A credential has up to three parts: an identifier, a secret and an endpoint. A few patterns are strong enough to be
reported alone. Others, like a short password, a high-entropy string or a URL, are common in harmless text. Such a
weak candidate is reported only if a complementary part is nearby in the same scope, which is a paragraph or a
section of a configuration file. A secret complements an identifier or an endpoint, and vice versa.

Scopes never cross documents, so the interval join between parts runs locally on each row and needs no shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleetlens.llm.tasks import make_arrow_udf

# Maximum number of characters between two linked parts.
LINK_DISTANCE = 200


class Detector(NamedTuple):
    """A regex rule for one ``kind`` of span. The ``value`` group captures the sensitive text and must pass ``accepted``.

    An optional ``lead`` group matches context that is excluded from the span. Patterns must use syntax supported by
    both Python and RE2, because RE2 prefilters the texts.
    """

    kind: str
    part: str
    strong: bool
    pattern: str
    accepted: Callable[[str], bool] = bool


class Span(NamedTuple):
    """A match, with offsets in code points. Its sensitive value runs from ``value_start`` to the exclusive ``end``."""

    kind: str
    part: str
    strong: bool
    start: int
    value_start: int
    end: int
    linked: bool = False


def _is_high_entropy(value: str) -> bool:
    """Check that the value is not word-like, mixes digits and both cases, and has entropy >= 3.5 bits per character."""
    if re.fullmatch(r"(?:[A-Z]?+[a-z]{3,}+|[0-9/_-])++", value):
        return False
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return entropy >= 3.5 and all(
        any(map(predicate, value))
        for predicate in (str.isdigit, str.islower, str.isupper)
    )


_ASSIGNMENT_REGEX = r"""["']? *[:=] *["']?"""
_UNQUOTED_VALUE_CHAR = r"""[^\s"'`;,<>\[\]{}]"""
_URL_SCHEME_REGEX = r"\b[a-z][a-z0-9+]{1,15}://"
_URL_USERINFO_CHAR = r"""[^\s/?#"'<>\[\]]"""
_URL_USER_CHAR = r"""[^\s/?#"'<>\[\]:@]"""
_HOST_REGEX = r"[\w-]+(?:[.:][\w-]+)+"

# Short options (-h, -u, -p) indicate credentials only on a database client's command line.
_MYSQL_COMMAND_REGEX = r"(?P<lead>\b(?:mysql|mariadb)[^\n]{0,200}? )"

DETECTORS = (
    Detector(
        "assign",
        "secret",
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}(?P<value>[A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 8,
    ),
    Detector("access", "identifier", True, r"(?P<value>AKIA[A-Z0-9]{12,})"),
    Detector("hex", "secret", True, r"(?P<value>[0-9a-f]{32,})"),
    Detector(
        "password",
        "secret",
        False,
        rf"(?i:password|passwd|passphrase|\bpwd|\bpass|_pass|secret){_ASSIGNMENT_REGEX}(?P<value>{_UNQUOTED_VALUE_CHAR}{{4,}})",
    ),
    Detector(
        "random",
        "secret",
        False,
        r"(?P<value>[A-Za-z0-9+/_-]{20,}=?=?)",
        _is_high_entropy,
    ),
    Detector(
        "account",
        "identifier",
        False,
        rf"(?i:user(?:_?name|_?id)?|\buid|login|(?:client|account|app|key)_?id){_ASSIGNMENT_REGEX}(?P<value>[\w.@-]{{2,}})",
    ),
    Detector(
        "url",
        "endpoint",
        False,
        rf"(?:(?P<lead>{_URL_SCHEME_REGEX}{_URL_USERINFO_CHAR}*@)|{_URL_SCHEME_REGEX})(?P<value>[\w.:%-]*\w)",
    ),
    Detector(
        "host",
        "endpoint",
        False,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_REGEX}(?P<value>{_HOST_REGEX})",
    ),
    Detector(
        "account",
        "identifier",
        False,
        rf"(?P<lead>{_URL_SCHEME_REGEX})(?P<value>{_URL_USER_CHAR}+)(?::{_URL_USERINFO_CHAR}*)?@",
    ),
    Detector(
        "password",
        "secret",
        False,
        rf"(?P<lead>{_URL_SCHEME_REGEX}{_URL_USER_CHAR}*:)(?P<value>{_URL_USERINFO_CHAR}+)@",
    ),
    Detector(
        "host",
        "endpoint",
        False,
        rf"{_MYSQL_COMMAND_REGEX}(?:-h ?|--host )(?P<value>{_HOST_REGEX})",
    ),
    Detector(
        "account",
        "identifier",
        False,
        rf"{_MYSQL_COMMAND_REGEX}(?:-u ?|--user )(?P<value>\w[\w.@-]+)",
    ),
    Detector(
        "password",
        "secret",
        False,
        rf"""{_MYSQL_COMMAND_REGEX}-p["']?(?P<value>{_UNQUOTED_VALUE_CHAR}{{4,}})""",
    ),
)

# URL path segments are often long and random but public, so they are excluded from high-entropy detection.
_URL_BEFORE_QUERY_PATTERN = re.compile(
    rf"""{_URL_SCHEME_REGEX}[^\s?#"'<>]*""", re.ASCII
)

# A blank line, a section header like [staging], or a YAML document separator.
_SCOPE_BREAK_PATTERN = re.compile(r"\n[ \t]*(?:\[[^\]\n]*\][ \t]*|---[ \t]*)?\r?(?=\n)")

_SPANS_SCHEMA = "array<struct<kind string, part string, strong boolean, start long, value_start long, end long, linked boolean>>"


def scan_secrets(docs: DataFrame, distance: int = LINK_DISTANCE) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row of ``docs`` (``doc_id``, ``text``). See :class:`Span` for the fields.

    Matches of one kind are leftmost and do not overlap. Spans are sorted by start, with ties in ``DETECTORS`` order.
    Null and empty texts have no spans, and long texts are not truncated. Each row is scanned independently, even if
    its id is null or duplicated. Other columns are ignored, and empty input produces no rows.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_SPANS_SCHEMA))

    @make_arrow_udf(_SPANS_SCHEMA)
    def credential_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = {row_idx: spans for row_idx, _, spans in _scan(texts, distance)}
        return pa.array(
            [spans_by_row.get(row_idx, []) for row_idx in range(len(texts))], arrow_type
        )

    return docs.select("doc_id", credential_spans("text").alias("spans"))


def redact_text(
    text: Column | str, mask: str = "[REDACTED]", distance: int = LINK_DISTANCE
) -> Column:
    """Replace the value of each span that :func:`scan_secrets` reports with ``mask``. Nulls are preserved.

    Overlapping or adjacent values share one mask. A text without spans is unchanged.
    """

    @make_arrow_udf("string")
    def mask_credentials(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row_idx: _mask_spans(content, spans, mask)
            for row_idx, content, spans in _scan(texts, distance)
            if spans
        }
        return pa.array(map(redacted_by_row.get, range(len(texts))), pa.string())

    # The UDF returns null for unchanged texts, so only the few redacted ones are serialized back from Python.
    return F.coalesce(mask_credentials(text), text)


def _scan(texts: pa.Array, distance: int) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the index, text and spans of each row that passes the regex prefilter.

    Weak identifiers and endpoints alone never produce spans, so the prefilter uses only strong and secret detectors.
    """
    content = texts.cast(pa.large_binary())
    prefilter_hits = {
        d: _matches_detector(content, d)
        for d in DETECTORS
        if d.strong or d.part == "secret"
    }
    row_indices = np.flatnonzero(np.any(list(prefilter_hits.values()), axis=0))
    candidate_texts = content.take(row_indices)
    hits = np.array(
        [
            (
                prefilter_hits[d][row_indices]
                if d in prefilter_hits
                else _matches_detector(candidate_texts, d)
            )
            for d in DETECTORS
        ]
    )
    for row_idx, raw_text, row_hits in zip(
        row_indices.tolist(), candidate_texts, hits.T
    ):
        text = raw_text.as_py().decode(errors="replace")
        candidates = [
            span
            for detector in compress(DETECTORS, row_hits)
            for span in _matches(detector, text)
        ]
        yield row_idx, text, link_secret_parts(text, candidates, distance)


def _matches_detector(texts: pa.Array, detector: Detector) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, detector.pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _matches(detector: Detector, text: str) -> Iterator[Span]:
    if detector.kind == "random":
        text = _URL_BEFORE_QUERY_PATTERN.sub(lambda url: " " * len(url[0]), text)
    for match in re.finditer(detector.pattern, text, re.ASCII):
        if detector.accepted(match["value"]):
            start = match.start() + len(match.groupdict().get("lead") or "")
            yield Span(
                detector.kind,
                detector.part,
                detector.strong,
                start,
                *match.span("value"),
            )


def link_secret_parts(text: str, candidates: list[Span], distance: int) -> list[Span]:
    """Keep strong candidates, and weak ones that have a complementary part within ``distance`` in the same scope.

    This is an interval semi-join: binary searches look for a complement on either side, so no pairs are
    materialized. Overlapping parts do not link, and weak candidates with the value range of a strong one are dropped.
    """
    strong_ranges = {(span.value_start, span.end) for span in candidates if span.strong}
    candidates = [
        span
        for span in candidates
        if span.strong or (span.value_start, span.end) not in strong_ranges
    ]
    scope_breaks = [match.start() for match in _SCOPE_BREAK_PATTERN.finditer(text)]
    starts = defaultdict(list)
    ends = defaultdict(list)
    for span in candidates:
        join_key = bisect_left(scope_breaks, span.start), span.part == "secret"
        starts[join_key].append(span.start)
        ends[join_key].append(span.end)
    for positions in (*starts.values(), *ends.values()):
        positions.sort()

    def has_complement(span: Span) -> bool:
        join_key = bisect_left(scope_breaks, span.start), span.part != "secret"
        range_before = (span.start - distance, span.start)
        range_after = (span.end, span.end + distance)
        return _any_within(ends[join_key], *range_before) or _any_within(
            starts[join_key], *range_after
        )

    flagged_spans = (span._replace(linked=has_complement(span)) for span in candidates)
    return sorted(
        (span for span in flagged_spans if span.strong or span.linked),
        key=lambda span: span.start,
    )


def _any_within(positions: list[int], low: int, high: int) -> bool:
    return bisect_left(positions, low) < bisect_right(positions, high)


def _mask_spans(text: str, spans: Iterable[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
