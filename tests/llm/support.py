"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.frames import create_literal_df

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "kept size copies digest node bucket row key start signals quality n_words bytes host path rule page spans "
    "payload place segment own count cluster unit twin clean target weight id variant _salt _row_hash dotted.name"
).split()

STOP_WORDS = "the of and to a in is it for on".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words mixed with stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        random_word = "".join(rng.choices("etaoinshrdlucmé", k=rng.randint(4, 9)))
        return rng.choice(STOP_WORDS) if rng.random() < 0.3 else random_word

    return " ".join(
        generate_word() + "." * (i % 12 == 11 or i == num_words - 1)
        for i in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = "".join(rng.choices("xyzqw", k=7))
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        )
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of document IDs and texts, with extra columns to test for name collisions."""
    return add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def brute_force_components(
    rows: Sequence[tuple], is_linked: Callable[[object, object], bool]
) -> list[tuple]:
    """Compute the connected components of (id, value) rows by comparing all pairs.

    Returns an (id, degree, component id, kept) tuple for each row.
    """
    degrees = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if is_linked(rows[left][1], rows[right][1]):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                components[left] |= components[right]
                for member in components[right]:
                    components[member] = components[left]
    ids = [row[0] for row in rows]
    component_ids = [
        min(
            (ids[member] for member in component if ids[member] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (row_id, degree, component_id, row_id == component_id)
        for row_id, degree, component_id in zip(ids, degrees, component_ids)
    ]
