"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables. All stages
except the last return documents. See each operator for how it handles nulls, duplicate rows and empty tables.
Extra columns pass through unchanged until the packing stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.chosen_path import ChosenPathJoin
from fleetlens.llm.cube_mixing import assign_cyclic_weights, sample_mixture
from fleetlens.llm.packing import ConflictPacker
from fleetlens.llm.quality import drop_low_quality
from fleetlens.llm.queries import MIX_LIMITS, WEIGHT_CYCLE, read_corpus_table
from fleetlens.llm.secret_scan import redact_text
from fleetlens.llm.words import word_count
from fleetlens.storage.scratch import materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return ChosenPathJoin(n=5, threshold=0.8).deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, if present, where the text changes. No rows are dropped."""
    redacted_df = docs.select(
        F.struct("*").alias("row"), redact_text("text").alias("clean")
    )
    updated_row = F.col("row").withField("text", F.col("clean"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("clean").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.expr("clean != row.text"), updated_row).otherwise(
        F.col("row")
    )
    return redacted_df.select(output_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so every source meets its target. Duplicates keep their id."""
    return sample_mixture(
        docs,
        word_count("text"),
        assign_cyclic_weights(docs, WEIGHT_CYCLE),
        **MIX_LIMITS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences, keeping copies of the same text in separate sequences.

    Returns one row per document chunk, with its position and cleaned text.
    """
    return ConflictPacker().pack_texts(docs, F.xxhash64("text"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet and read back by the next stage. Once that stage has written its
    own output, the previous output and all intermediate tables are deleted.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
