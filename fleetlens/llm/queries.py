"""Run the operators with production settings on a directory of corpus tables stored as ``<name>.parquet``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.chosen_path import ChosenPathJoin
from fleetlens.llm.cube_mixing import assign_cyclic_weights, plan_mix
from fleetlens.llm.lattice_dedup import LatticeDedup
from fleetlens.llm.lexical_search import BestPositionSearch, build_index
from fleetlens.llm.mixture_packing import MixturePacker
from fleetlens.llm.packing import ConflictPacker
from fleetlens.llm.periodic_runs import PeriodicRunDetector
from fleetlens.llm.quality import score_quality
from fleetlens.llm.repeat_dedup import RepeatDedup
from fleetlens.llm.secret_scan import DETECTORS, scan_secrets
from fleetlens.llm.tokens import Tokenizer
from fleetlens.llm.url_filter import apply_url_rules, build_rule_table
from fleetlens.llm.words import word_count
from fleetlens.storage.location import Location, PathLike

# Data mix: weights are assigned to sources cyclically. The budget is 150% of all words, with at most two epochs each.
WEIGHT_CYCLE = (3, 1, 2)
MIX_LIMITS = {"budget": 1.5, "max_epochs": 2}

ALLOWED_SITES = ("com/", "www.example.com/en/")
BLOCKED_SITES = ("example.com/en/", "net/es/", "net/fr/")

# Tokenizer settings for packing: the vocabulary file, the environment variable for its directory, and the EOS token id.
VOCABULARY_FILE = "word_bpe_49k.json"
VOCABULARY_DIR_ENV_VAR = "TOKENIZER_DIR"
EOS_TOKEN_ID = 2


def read_corpus_table(
    spark: SparkSession, corpus_dir: PathLike, name: str
) -> DataFrame:
    """Read a full corpus table from Parquet."""
    return spark.read.parquet((Location(spark, corpus_dir) / f"{name}.parquet").pattern)


def embedding_duplicates(spark: SparkSession, corpus_dir: PathLike) -> DataFrame:
    """Return each vector's edges and connected component, linking same-label vectors at cosine similarity >= 0.98."""
    return LatticeDedup(threshold=0.98).components(
        read_corpus_table(spark, corpus_dir, "embeddings")
    )


def source_mix(spark: SparkSession, corpus_dir: PathLike) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return plan_mix(
        docs,
        word_count("text"),
        assign_cyclic_weights(docs, WEIGHT_CYCLE),
        **MIX_LIMITS,
    )


def repeated_passages(spark: SparkSession, corpus_dir: PathLike) -> DataFrame:
    """Remove previously seen substrings of 100+ bytes and return per-document stats and a digest of the remaining text."""
    return (
        RepeatDedup(min_length=100)
        .remove(read_corpus_table(spark, corpus_dir, "documents"))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "n_bytes - length(kept) AS n_removed",
            "bigint(size(spans)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def repeat_groups(spark: SparkSession, corpus_dir: PathLike) -> DataFrame:
    """Return every maximal repeat of at least 100 bytes with its first position, length and occurrence count."""
    return RepeatDedup(min_length=100).repeats(
        read_corpus_table(spark, corpus_dir, "documents")
    )


def url_verdicts(spark: SparkSession, corpus_dir: PathLike) -> DataFrame:
    """Return whether each page is allowed, based on the rule matching its own URL or those matching its aliases."""
    return apply_url_rules(
        read_corpus_table(spark, corpus_dir, "pages"),
        build_rule_table(spark, ALLOWED_SITES, BLOCKED_SITES),
    )


def document_quality(spark: SparkSession, corpus_dir: PathLike) -> DataFrame:
    """Return each document's basic signals, its posterior quality score and whether it passes the filter."""
    return score_quality(read_corpus_table(spark, corpus_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality", "objections"),
    )


def similar_documents(spark: SparkSession, corpus_dir: PathLike) -> DataFrame:
    """Return each document's edges and near-duplicate cluster, at Jaccard similarity >= 0.8 over word 5-gram sets."""
    return ChosenPathJoin(n=5, threshold=0.8).classes(
        read_corpus_table(spark, corpus_dir, "documents")
    )


def document_secrets(spark: SparkSession, corpus_dir: PathLike) -> DataFrame:
    """Return each document's count per high-confidence secret type, a digest of those spans, and all detected spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    strong_kinds = [detector.kind for detector in DETECTORS if detector.strong]
    return scan_secrets(read_corpus_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in strong_kinds
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, corpus_dir: PathLike) -> DataFrame:
    """Return each chunk's placement in 2,048-word sequences. Duplicate texts never share a sequence."""
    return ConflictPacker().pack(
        read_corpus_table(spark, corpus_dir, "documents"),
        word_count("text"),
        F.xxhash64("text"),
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, first run with the most repeats, and digests of its runs and collapsed text."""
    has_more_repeats = "run.length * best.period > best.length * run.period"
    formatted_runs = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return (
        PeriodicRunDetector(min_length=24, min_repeats=3)
        .collapse(docs)
        .withColumn(
            "best",
            F.expr(
                f"aggregate(runs, get(runs, 0), (best, run) -> if({has_more_repeats}, run, best))"
            ),
        )
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "best.*",
            "1000 * best.length div best.period AS exponent_milli",
            f"sha2(array_join({formatted_runs}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def mixed_windows(
    spark: SparkSession,
    corpus_dir: PathLike,
    vocab_dir: str | os.PathLike | None = None,
) -> DataFrame:
    """Return each chunk's placement and checksum in 4,096-token windows that match the corpus's source proportions."""
    tokenizer = Tokenizer(
        Path(vocab_dir or os.environ[VOCABULARY_DIR_ENV_VAR]) / VOCABULARY_FILE,
        EOS_TOKEN_ID,
        by_word=True,
    )
    chunks_df = MixturePacker(window=4096).pack(
        read_corpus_table(spark, corpus_dir, "documents"), tokenizer
    )
    return chunks_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def benchmark_search(spark: SparkSession, corpus_dir: PathLike) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item, to detect test set contamination."""
    index = build_index(read_corpus_table(spark, corpus_dir, "documents"))
    return BestPositionSearch(top=20).search(
        index, read_corpus_table(spark, corpus_dir, "benchmark")
    )
