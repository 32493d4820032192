import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm.quality import Rule, drop_low_quality, fit_label_model, score_quality
from fleetlens.llm.queries import read_corpus_table, document_quality
from fleetlens.operators.frames import create_literal_df
from tests.llm.support import make_documents_df, generate_text, split_words
from tests.support import collect_as_dict, sort_rows, get_physical_plan, collect_sorted

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_corpus_metrics_match_reference_and_predictions_match_held_out_labels(
    spark, corpus, corpus_texts
):
    scored_df = document_quality(spark, corpus)
    assert collect_sorted(scored_df, *BASE_COLUMNS) == sort_rows(
        expected_base_metrics(*row) for row in corpus_texts
    )
    labels_df = read_corpus_table(spark, corpus, "labels")
    labelled_df = (
        scored_df.filter("NOT base_failed")
        .select("doc_id", "kept")
        .join(labels_df, "doc_id")
    )
    keep_rates = collect_as_dict(
        labelled_df.groupBy("quality").agg(F.expr("avg(int(kept)) AS share")),
        "quality",
        "share",
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.05


def test_edge_case_rows_match_reference(spark):
    phrase = "a b c d e f g h i j k l m n o"
    at_threshold = f"{phrase} {' '.join(map(str, range(70)))} {phrase}"
    texts = [
        None,
        "",
        " \t\r\n",
        "x\n\nx\n \n \nx \nx",
        "a\u00a0b 😀\x0bc\x1cd\0",
        phrase,
        phrase,
        "z " * 9,
        at_threshold,
    ]
    rows = [
        *enumerate(
            [
                *texts,
                at_threshold.replace(" 7 ", " "),
                generate_text(1, 150_000),
                "y" * 10**6,
            ]
        ),
        (None, "é"),
        (1, ""),
    ]
    assert collect_sorted(
        score_quality(make_documents_df(spark, rows)), *BASE_COLUMNS
    ) == sort_rows(expected_base_metrics(*r) for r in rows)


def test_tolerates_single_negative_vote_but_drops_low_quality_documents(spark):
    clean_texts = [generate_text(seed, 200) for seed in range(60)]
    low_quality_texts = [
        text.upper().replace(" ", "!! ") for text in clean_texts[:5]
    ] + [text.replace(" ", " | ") for text in clean_texts[:5]]
    docs_df = make_documents_df(
        spark,
        enumerate([clean_texts[0].rstrip("."), *clean_texts, *low_quality_texts, None]),
    )
    assert collect_sorted(
        score_quality(docs_df).filter("doc_id = 0"), "objections", "kept"
    ) == [("closed_lines", True)]
    filtered_df = drop_low_quality(docs_df)
    assert collect_sorted(filtered_df) == collect_sorted(docs_df.filter("doc_id <= 60"))
    assert get_physical_plan(drop_low_quality(docs_df)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("spoil, kept", [(" ", 100), ("$$$ ", 0)])
def test_single_class_corpus_is_kept_or_dropped_entirely(spark, spoil, kept):
    docs_df = make_documents_df(
        spark,
        (
            (seed, generate_text(seed, 20 + 3 * seed).replace(" ", spoil))
            for seed in range(100)
        ),
    )
    assert drop_low_quality(docs_df).count() == kept


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.92, 0.95, 0.97, 0.93])
    accuracy_on_bad = np.array([0.9, 0.6, 0.75, 0.3, 0.85])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    signals_df = create_literal_df(
        spark, votes.tolist(), "a int, b int, c int, d int, e int"
    )
    model = fit_label_model(
        signals_df, [Rule(name, name, (1, 1), (0, 1)) for name in signals_df.columns]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good + model.accuracy_on_bad == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.03
    )


def test_handles_empty_table(spark):
    assert score_quality(make_documents_df(spark, [])).count() == 0
