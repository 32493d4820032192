"""Quality filtering by weak supervision.

Each rule is a labeling function that votes positive, votes negative or abstains. Expectation-maximization estimates
each rule's accuracy on good and bad documents from the agreement between rules alone (Dawid and Skene, 1979).
Documents are then filtered on their posterior probability of being good, so one failed rule need not reject them.

The text is read once and never shuffled. Fitting needs only the count of each vote pattern.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    splitmix64,
    bounds_to_run_ids,
    concat_ranges,
    run_bounds,
    run_sums,
    slice_texts,
)
from fleetlens.llm.tasks import make_arrow_udf
from fleetlens.llm.words import WordSpans
from fleetlens.storage.scratch import materialize

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of eight words that occur more than once in the text",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end like a sentence",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_letters": "ASCII letters, and all characters beyond ASCII",
    "n_bare_words": "words that begin and end with a letter",
    "n_short_words": "bare words of up to three bytes, which in most languages are the function words",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the commonest word",
}

# Hard filter: documents this short or this repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Vote pattern counts are collected to the driver, and there can be up to 3**MAX_RULES patterns.
MAX_RULES = 14

_REPEAT_WINDOW = 8
_SENTENCE_ENDS = tuple(end.encode() for end in ".!?\"')…”»。！？")


class Rule(NamedTuple):
    """A labeling function based on ``measure``, a SQL expression over the signals.

    Votes +1 if the value is within ``good`` and -1 if it is outside ``tolerated``. Abstains in between or on null.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    @property
    def vote(self) -> Column:
        value = F.expr(self.measure)
        return (
            F.when(value.between(*self.good), 1)
            .when(~value.between(*self.tolerated), -1)
            .otherwise(0)
        )


PROSE_RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule("letters", "try_divide(n_letters, word_chars)", (0.9, 1), (0.8, 1)),
    Rule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.15), (0, 0.4)),
    Rule("digits", "try_divide(n_digits, word_chars)", (0, 0.05), (0, 0.3)),
    Rule("word_length", "try_divide(word_chars, n_words)", (3.5, 7), (3, 10)),
    Rule("bare_words", "try_divide(n_bare_words, n_words)", (0.7, 1), (0.55, 1)),
    Rule(
        "function_words", "try_divide(n_short_words, n_words)", (0.15, 0.7), (0.05, 0.9)
    ),
    Rule("top_word", "try_divide(n_top_word, n_words)", (0, 0.12), (0, 0.25)),
    Rule(
        "vocabulary",
        "try_divide(n_distinct_words, sqrt(n_words))",
        (4, np.inf),
        (2, np.inf),
    ),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.4)),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", (0, 0.05), (0, 0.25)),
    Rule("closed_lines", "try_divide(n_closed_lines, n_lines)", (0.8, 1), (0.3, 1)),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's accuracy on good and on bad documents when it does not abstain."""

    rules: tuple[Rule, ...]
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a good document and the log-likelihood ratios of positive and negative votes."""
        accuracy_on_good = np.array(self.accuracy_on_good)
        accuracy_on_bad = np.array(self.accuracy_on_bad)
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return (
            prior,
            np.log(accuracy_on_good / (1 - accuracy_on_bad)),
            np.log((1 - accuracy_on_good) / accuracy_on_bad),
        )

    def judge(self, signals_df: DataFrame, threshold: float) -> DataFrame:
        """Score the signals, adding ``base_failed``, ``kept``, ``quality`` and ``objections`` columns."""
        log_odds, pos_weights, neg_weights = self.evidence()
        for rule, pos_weight, neg_weight in zip(
            self.rules, pos_weights.tolist(), neg_weights.tolist()
        ):
            log_odds += F.lit([neg_weight, 0.0, pos_weight])[rule.vote + 1]
        quality = 1 / (1 + F.exp(-log_odds))
        return signals_df.withColumns(
            {
                "base_failed": F.expr(BASE_FAILURE_CONDITION),
                "kept": ~F.expr(BASE_FAILURE_CONDITION) & (quality >= threshold),
                "quality": quality,
                "objections": F.concat_ws(
                    ",", *(F.when(rule.vote < 0, rule.name) for rule in self.rules)
                ),
            }
        )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, threshold: float = 0.5
) -> DataFrame:
    """Fit a label model on ``docs`` (``doc_id``, ``text``) and score every row with it.

    Returns ``doc_id``, the ``SIGNALS``, ``base_failed``, ``kept``, ``quality`` (the posterior) and ``objections``
    (the rules that voted negative). The threshold is inclusive. Null and empty texts have no words and fail the
    hard filter; long texts are not truncated. Each row is scored on its own text, even if its id is null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    signals_df = materialize(
        docs.select("doc_id", compute_text_signals("text").alias("signals")).select(
            "doc_id", "signals.*"
        )
    )
    return fit_label_model(signals_df, rules).judge(signals_df, threshold)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, preserving all input columns regardless of their names.

    The signals are computed twice, which is cheaper than materializing or shuffling the texts.
    """
    signals_df = docs.select(
        F.struct("*").alias("row"), compute_text_signals("text").alias("signals")
    ).select("row", "signals.*")
    return (
        fit_label_model(signals_df, rules)
        .judge(signals_df, threshold)
        .filter("kept")
        .select("row.*")
    )


def fit_label_model(
    signals_df: DataFrame, rules: Sequence[Rule] = PROSE_RULES, tolerance: float = 1e-8
) -> LabelModel:
    """Estimate rule accuracies from the votes on all rows, running EM until no estimate moves by more than ``tolerance``.

    Estimates are clipped to encode the assumption that rules beat chance and rarely vote against a good document.
    Without clipping, an all-good or all-bad corpus would be split into two classes on some irrelevant feature.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"between 1 and {MAX_RULES} rules are needed, not {len(rules)}"
        )
    pattern = sum((rule.vote + 1) * 3**idx for idx, rule in enumerate(rules))
    pattern_table = (
        signals_df.groupBy(pattern.alias("pattern"))
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    counts = pattern_table["count"].to_numpy()
    votes = (
        pattern_table["pattern"].to_numpy()[:, None]
        // 3 ** np.arange(len(rules), dtype=np.int32)
        % 3
        - 1
    )
    pos_votes, neg_votes = votes > 0, votes < 0

    posterior = np.where(neg_votes.any(axis=1), 0.1, 0.9)
    prev_estimates = np.inf
    while True:
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        good_share = _smoothed_rate(good_counts.sum(), bad_counts.sum(), 0.5).clip(
            0.05, 0.95
        )
        accuracy_on_good = _smoothed_rate(
            good_counts @ pos_votes, good_counts @ neg_votes, 0.95
        ).clip(0.9, 0.995)
        accuracy_on_bad = _smoothed_rate(
            bad_counts @ neg_votes, bad_counts @ pos_votes, 0.4
        ).clip(0.1, 0.995)
        model = LabelModel(
            tuple(rules),
            float(good_share),
            tuple(accuracy_on_good.tolist()),
            tuple(accuracy_on_bad.tolist()),
        )
        estimates = np.concatenate([[good_share], accuracy_on_good, accuracy_on_bad])
        if np.abs(estimates - prev_estimates).max() <= tolerance:
            return model
        prev_estimates = estimates
        prior, pos_weights, neg_weights = model.evidence()
        posterior = 1 / (
            1 + np.exp(-(prior + pos_votes @ pos_weights + neg_votes @ neg_weights))
        )


def _smoothed_rate(
    successes: np.ndarray, failures: np.ndarray, prior_rate: float
) -> np.ndarray:
    """Return the success rate, smoothed with two pseudo-observations at ``prior_rate``."""
    return (successes + 2 * prior_rate) / (successes + failures + 2)


def compute_text_signals(text: Column | str) -> Column:
    """Return a struct column of the ``SIGNALS`` computed over the full text. All fields are 0 for null text."""

    @make_arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def signals_udf(texts: pa.Array) -> pa.Array:
        slice_signals = [
            _compute_signals(WordSpans(texts[row_slice]))
            for row_slice in slice_texts(texts)
        ]
        fields = [
            np.concatenate([signals[name] for signals in slice_signals], dtype=np.int64)
            for name in SIGNALS
        ]
        return pa.StructArray.from_arrays(fields, list(SIGNALS))

    # Mark the UDF nondeterministic, or predicate pushdown would duplicate the call when filtering on the signals.
    return signals_udf.asNondeterministic()(text)


def _compute_signals(words: WordSpans) -> dict[str, np.ndarray]:
    repeat_signals = {"n_repeat_words": _count_words_in_repeated_windows(words)}
    return (
        _character_signals(words)
        | _word_signals(words)
        | _line_signals(words)
        | repeat_signals
    )


def _build_byte_mask(*byte_ranges: bytes) -> np.ndarray:
    """Build a boolean mask over the 256 byte values from inclusive ranges, each given by its first and last byte."""
    return np.array(
        [
            any(byte_range[0] <= value <= byte_range[-1] for byte_range in byte_ranges)
            for value in range(256)
        ]
    )


# Non-ASCII characters are counted by their UTF-8 leading byte, which is 0xC0 or higher.
_SIGNAL_BYTE_MASKS = {
    "word_chars": ~_build_byte_mask(b" ", b"\t\r", b"\x80\xbf"),
    "n_symbols": _build_byte_mask(b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"),
    "n_capitals": _build_byte_mask(b"AZ"),
    "n_digits": _build_byte_mask(b"09"),
    "n_letters": _build_byte_mask(b"AZ", b"az", b"\xc0\xff"),
}
_LETTER_BYTE_MASK = _build_byte_mask(b"AZ", b"az", b"\x80\xff")


def _character_signals(words: WordSpans) -> dict[str, np.ndarray]:
    histograms = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(words.data, words.text_bounds[1:-1])
        ]
    )
    return {
        name: histograms[:, mask].sum(axis=1)
        for name, mask in _SIGNAL_BYTE_MASKS.items()
    }


def _word_signals(words: WordSpans) -> dict[str, np.ndarray]:
    is_bare_word = (
        _LETTER_BYTE_MASK[words.data[words.starts]]
        & _LETTER_BYTE_MASK[words.data[words.ends - 1]]
    )
    text_idx = bounds_to_run_ids(words.bounds)
    # Pack the text index into the high bits so a single sort groups identical words within each text.
    group_bounds = run_bounds(
        np.sort(text_idx.view(np.uint64) << 45 | words.hashes >> 19)
    )
    top_word_counts = np.zeros_like(words.counts)
    np.maximum.at(top_word_counts, text_idx[group_bounds[:-1]], np.diff(group_bounds))
    return {
        "n_words": words.counts,
        "n_bare_words": run_sums(is_bare_word, words.bounds),
        "n_short_words": run_sums(
            is_bare_word & (words.ends - words.starts <= 3), words.bounds
        ),
        "n_distinct_words": np.diff(np.searchsorted(group_bounds, words.bounds)),
        "n_top_word": top_word_counts,
    }


def _line_signals(words: WordSpans) -> dict[str, np.ndarray]:
    counts = []
    for text in np.split(words.data, words.text_bounds[1:-1]):
        lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
        n_punctuated = sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines)
        counts.append((len(lines), len(lines) - len(set(lines)), n_punctuated))
    return dict(zip(("n_lines", "n_dup_lines", "n_closed_lines"), np.array(counts).T))


def _count_words_in_repeated_windows(words: WordSpans) -> np.ndarray:
    ngram_hashes, bounds = words.ngrams(_REPEAT_WINDOW)
    _, inverse, counts = np.unique(
        ngram_hashes + splitmix64(bounds_to_run_ids(bounds).view(np.uint64)),
        return_inverse=True,
        return_counts=True,
    )
    repeat_starts = concat_ranges(words.bounds[:-1], np.diff(bounds))[
        counts[inverse] > 1
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return run_sums(is_repeated, words.bounds)
