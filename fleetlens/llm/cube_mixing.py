"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

All documents in a source have the same expected number of copies. The integer part is always taken, and the
fractional part is the inclusion probability of one extra copy. Independent Bernoulli sampling would miss the target
by a few long documents. Instead, the *flight phase* applies a random walk to the probabilities that preserves the
source's expected token and document counts, until at most two remain fractional. The *landing phase* rounds those.

Large sources are processed in blocks, and the few undecided documents from each block are merged for the next round.
"""

from collections.abc import Sequence
from functools import partial
from itertools import count, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import columns
from fleetlens.llm.tasks import Batches, map_groups, schema_to_ddl
from fleetlens.operators.frames import union_by_name
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.operators.ordering import (
    numbered,
    number_duplicates,
    aggregate_preceding_rows,
)
from fleetlens.storage.scratch import materialize

BLOCK_ROWS = 4096

# Stop a block once at most this many documents are undecided, so the final flight phase has a choice of directions.
_MAX_CARRYOVER = 64
_ROUNDING_TOLERANCE = 1e-9

_DUPLICATES_PER_BATCH = 2**20


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = numbered(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "place"
    )
    return sources.select(
        "source",
        F.lit(list(cycle))[((F.col("place") - 1) % len(cycle)).cast("int")].alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute how many copies to sample of each row of ``docs`` (``doc_id``, ``source``), with ``size`` tokens each.

    A total of ``budget`` times the corpus token count is allocated to the sources in proportion to ``weights``
    (``source``, ``weight``). Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources. Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``,
    ``copies`` and ``source``. The result depends on the seed but not on the partitioning.

    The landing phase picks the rounding closest to the target. A source's last two inclusion probabilities are
    therefore not preserved exactly, and its target may be missed by up to half a document, which is noticeable for
    sources with few documents.

    A null size counts as 0, and a null source is treated like any other. Sources with no weight or no tokens are not
    sampled. Rows with null or duplicate ids are sampled separately. Other columns are ignored, and empty input
    produces no rows.
    """
    if budget < 0 or max_epochs <= 0 or block_rows < 2 * _MAX_CARRYOVER:
        raise ValueError(
            f"the budget and the epochs must be positive, and blocks hold {2 * _MAX_CARRYOVER} rows or more"
        )
    # Wrap the source in a struct to get a null-safe join key.
    doc_sizes = docs.select(
        "doc_id", F.struct("source").alias("stratum"), _size(size).alias("size")
    )
    units = number_duplicates(doc_sizes, "twin")
    targets = _compute_stratum_targets(units, weights, budget, max_epochs)
    sampling_rate = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(float(max_epochs))
    )
    num_blocks = F.ceil(F.col("documents") / block_rows)
    undecided = join_lookups(units, Lookup(targets, "stratum")).select(
        *("doc_id", "stratum.source", "size", "source_size", "target"),
        F.xxhash64("stratum").alias("source_hash"),
        sampling_rate.alias("copies"),
        num_blocks.alias("blocks"),
        F.pmod(
            F.xxhash64("doc_id", "size", F.lit(seed), F.nullifzero("twin")), num_blocks
        ).alias("block"),
    )

    decided, fan_in = [], block_rows // _MAX_CARRYOVER
    for iteration in count():
        run_flights = partial(_run_block_flights, seed=[seed, iteration])
        order_by = ["source", "size", "doc_id", "copies"]
        updated = materialize(
            map_groups(
                undecided,
                ["source_hash", "block"],
                order_by,
                run_flights,
                schema_to_ddl(undecided),
            )
        )
        decided.append(updated.filter("copies = floor(copies)"))
        undecided = updated.filter("copies != floor(copies)").withColumns(
            {
                "blocks": F.ceil(F.col("blocks") / fan_in),
                "block": F.floor(F.col("block") / fan_in),
            }
        )
        if undecided.isEmpty():
            return union_by_name(decided).selectExpr(
                *("doc_id", "size", "source_size", "target"),
                *(
                    "size * bigint(copies) AS taken",
                    "bigint(copies) AS copies",
                    "source",
                ),
            )


def sample_mixture(
    docs: DataFrame, size: Column, weights: DataFrame, **options
) -> DataFrame:
    """Replicate each row as planned by :func:`plan_mix`, preserving all columns regardless of their names.

    The plan does not distinguish duplicates, meaning rows with the same id, source and size. If only some of them get
    an extra copy, it goes to the first ones. Their texts are never concentrated in one task, however many there are.
    """
    # Use a JSON join key, because a struct would be cast if field nullability differed between the two sides.
    join_key = F.to_json(F.struct("doc_id", "source", "size")).alias("unit")
    agg_exprs = (
        "count(*) AS twins",
        "min(copies) AS copies",
        "sum(copies) - count(*) * min(copies) AS extras",
    )
    copy_counts = materialize(
        plan_mix(docs, size, weights, **options)
        .groupBy(join_key)
        .agg(*map(F.expr, agg_exprs))
    )
    rows = docs.select(
        "doc_id", "source", _size(size).alias("size"), F.struct("*").alias("row")
    ).select(join_key, "row")
    if not copy_counts.filter("twins > 1").isEmpty():
        rows, copy_counts = _disambiguate_duplicates(rows, copy_counts)
    sampled = rows.join(copy_counts.filter("copies > 0").hint("merge"), "unit")
    return sampled.select("row", F.expr("explode(sequence(1, copies))")).select("row.*")


def _disambiguate_duplicates(
    rows: DataFrame, copy_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rekey both DataFrames with a unique ``unit`` per row. Duplicates are ranked in batches, without their texts."""
    indexed_rows = materialize(
        rows.withColumn("row_no", F.monotonically_increasing_id())
    )
    row_keys = indexed_rows.selectExpr("unit", "row_no", "1L AS ahead")
    ranked = aggregate_preceding_rows(
        row_keys,
        ["unit"],
        ["row_no"],
        F.expr(f"row_no div {_DUPLICATES_PER_BATCH}"),
        ahead=F.sum,
    )
    copies_expr = "copies + int(zeroifnull(ahead) < extras) AS copies"
    return (
        indexed_rows.selectExpr("row_no AS unit", "row"),
        join_lookups(ranked, Lookup(copy_counts, "unit"), how="inner").selectExpr(
            "row_no AS unit", copies_expr
        ),
    )


def _size(size: Column) -> Column:
    return F.greatest(size.cast("long"), F.lit(0))


def _compute_stratum_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each stratum's ``documents``, ``source_size`` and ``target``.

    Uses water-filling: the token allocation per unit of weight is increased until it converges.
    """
    weights = weights.groupBy(F.struct("source").alias("stratum")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        units.groupBy("stratum")
        .agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
        .join(weights, "stratum", "left")
        .withColumn("weight", F.expr("greatest(double(weight), 0D)"))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * tokens_per_weight > F.col("cap")
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        (next_estimate,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= tokens_per_weight:
            target = F.least("cap", F.col("weight") * tokens_per_weight)
            return sources.select(
                "stratum", "documents", "source_size", target.alias("target")
            )
        tokens_per_weight = next_estimate


def _run_block_flights(
    batch: pa.RecordBatch, bounds: np.ndarray, seed: list[int]
) -> Batches:
    sizes, copies, source_hash, block_ids, num_blocks = columns(
        batch, "size", "copies", "source_hash", "block", "blocks"
    )
    base_copies, probs = np.divmod(copies, 1)
    for start, stop in pairwise(bounds):
        rng = np.random.default_rng(
            [*seed, int(source_hash[start]) % 2**64, block_ids[start]]
        )
        block_probs = probs[start:stop]
        block_sizes = sizes[start:stop].astype(float)
        run_fast_flight_phase(block_probs, block_sizes, rng)
        if num_blocks[start] == 1:
            run_final_flight_phase(block_probs, block_sizes, rng)
            run_landing_phase(block_probs, block_sizes)
    yield batch.set_column(
        batch.schema.get_field_index("copies"), "copies", pa.array(base_copies + probs)
    )


def run_fast_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Resolve all but a few inclusion probabilities to 0 or 1, in place (based on Chauvet and Tillé, 2006).

    Three documents under two constraints leave one free direction. Each vectorized step moves every triple along its
    own direction.
    """
    while len(undecided := _fractional_indices(probs)) > _MAX_CARRYOVER:
        triples = rng.permutation(undecided)[: len(undecided) // 3 * 3].reshape(-1, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = 1, -1, 0
        probs[triples] = _step(probs[triples], directions, rng)


def run_final_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Resolve all but at most two inclusion probabilities to 0 or 1, in place.

    Each direction is the largest document's axis, projected onto the null space of the constraints. This resolves
    long documents first, while the remaining ones can still compensate for them.
    """
    while len(undecided := _fractional_indices(probs)) > 2:
        basis, _ = np.linalg.qr(
            np.column_stack([np.ones(len(undecided)), sizes[undecided]])
        )
        projections = np.eye(len(undecided)) - basis @ basis.T
        largest_index = np.argmax(
            np.where(projections.diagonal() > _ROUNDING_TOLERANCE, sizes[undecided], -1)
        )
        probs[undecided] = _step(probs[undecided], projections[largest_index], rng)


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> None:
    """Round the remaining probabilities in place, minimizing the token count error, then the document count error."""
    undecided = _fractional_indices(probs)
    roundings = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    errors = roundings - probs[undecided]
    probs[undecided] = roundings[
        np.lexsort([np.abs(errors.sum(axis=1)), np.abs(errors @ sizes[undecided])])[0]
    ]


def _fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Take a random step forward or backward to a face of the unit cube, preserving ``probs`` in expectation."""
    is_nonzero = directions != 0
    slacks = (np.where(directions * sign > 0, 1 - probs, probs) for sign in (1, -1))
    forward_step, backward_step = (
        np.min(
            slack / np.where(is_nonzero, np.abs(directions), 1),
            axis=-1,
            keepdims=True,
            where=is_nonzero,
            initial=np.inf,
        )
        for slack in slacks
    )
    is_forward = (
        rng.random(forward_step.shape) * (forward_step + backward_step) < backward_step
    )
    new_probs = probs + np.where(is_forward, forward_step, -backward_step) * directions
    return np.where(
        np.abs(new_probs - np.rint(new_probs)) < _ROUNDING_TOLERANCE,
        np.rint(new_probs),
        new_probs,
    )
