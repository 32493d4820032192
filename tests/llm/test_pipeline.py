"""All documents in this module, including the token in one of them, are synthetic test data."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.operators.frames import create_literal_df
from fleetlens.storage.scratch import materialize
from tests.llm.support import (
    replace_random_words,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_as_dict, collect_sorted

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (i, generate_text(i, 100 + 60 * i), "en", f"s{i % 2}", None) for i in range(40)
    ]
    clean_rows += [
        (40 + i, generate_text(40 + i, 30_000), "en", f"s{i % 2}", None)
        for i in range(2)
    ]
    secret_row = (
        50,
        f'{generate_text(50, 200)} token = "{"5e" * 20}" {generate_text(51, 20)}',
        None,
        None,
        0,
    )
    menu_text = generate_text(62, 99).replace(" ", " | ")
    low_quality_rows = [
        (doc_id, text, "en", "s0", 0)
        for doc_id, text in enumerate([None, "", menu_text], 60)
    ]
    duplicate_rows = [
        clean_rows[3],
        (70, *clean_rows[4][1:]),
        (71, replace_random_words(clean_rows[5][1], 1, 2), "en", "s0", 1),
        (None, *clean_rows[6][1:]),
    ]
    docs_df = add_conflicting_columns(
        create_literal_df(
            spark,
            [*clean_rows, secret_row, *low_quality_rows, *duplicate_rows],
            DOCUMENTS_SCHEMA,
        )
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = stage_dfs
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert Counter(row[:5] for row in filtered_df.collect()) == Counter(
        [*clean_rows, secret_row, *duplicate_rows]
    )
    assert [row[:5] for row in collect_sorted(deduplicated_df)] == [
        *clean_rows,
        secret_row,
    ]
    redacted_text = secret_row[1].replace("5e" * 20, "[REDACTED]")
    assert [row[:5] for row in collect_sorted(redacted_df)] == [
        *clean_rows,
        (50, redacted_text, None, None, len(redacted_text)),
    ]

    word_counts = {
        row.doc_id: len(split_words(row.text)) for row in redacted_df.collect()
    }
    sampled_word_counts = {
        doc_id: n_copies * word_counts[doc_id]
        for doc_id, n_copies in mixed_df.groupBy("doc_id").count().collect()
    }
    assert set(collect_sorted(mixed_df)) <= set(collect_sorted(redacted_df))
    assert (
        abs(sum(sampled_word_counts.values()) / sum(word_counts.values()) - 1.5) < 0.03
    )
    assert (
        collect_as_dict(
            packed_df.groupBy("doc_id").agg(F.sum("size").alias("sum")), "doc_id", "sum"
        )
        == sampled_word_counts
    )
    reconstructed_texts = defaultdict(str)
    for doc_id, copy_index, _, text in collect_sorted(
        packed_df, "doc_id", "copy", "start", "text"
    ):
        reconstructed_texts[doc_id, copy_index] += text
    assert [
        (doc_id, text) for (doc_id, _), text in reconstructed_texts.items()
    ] == collect_sorted(mixed_df, "doc_id", "text")
    assert reconstructed_texts[50, 0] == redacted_text
    assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == collect_sorted(
        packed_df
    )


def test_redaction_treats_n_chars_as_optional_and_preserves_its_type(spark):
    docs_df = create_literal_df(
        spark, [(1, f"token={'5e' * 20}", 46)], "doc_id long, text string, n_chars int"
    )
    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, "")
    ((_, text, n_chars),) = collect_sorted(redacted_df)
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and "5e" not in text
        and n_chars == len(text)
    )
    assert collect_sorted(
        corpus_pipeline.redact_secrets(spark, docs_df.drop("n_chars"), "")
    ) == [(1, text)]


def test_handles_empty_corpus(spark, tmp_path):
    create_literal_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
