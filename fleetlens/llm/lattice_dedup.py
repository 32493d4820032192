"""Near-duplicate detection for embeddings using E8 lattice LSH (Jégou, Amsaleg, Schmid and Gros, 2008).

Each hash table projects a unit vector onto a few blocks of eight random directions and quantizes each block to the
nearest E8 lattice point. Together these points identify the vector's cell. Multi-probing also assigns the vector to
the neighbouring cells with the closest boundaries. Vectors are shuffled to their cells as float16 to find candidates,
which are then verified by exact cosine similarity.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import linking
from fleetlens.llm.arrays import columns, flatten_bytes, splitmix64
from fleetlens.llm.tasks import Batches, make_arrow_udf, map_batches
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.storage.scratch import materialize

# The 240 shortest vectors of E8. Each points to a Voronoi cell that shares a facet with the origin's cell.
E8_ROOTS = np.array(
    [
        point
        for point in product((-1.0, 0.0, 1.0), repeat=8)
        if np.count_nonzero(point) == 2
    ]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)

# Projections are scaled so that a pair at the threshold differs by this standard deviation in each coordinate.
_THRESHOLD_SPREAD = 0.09

# Float16 rounding error is at most 2 ** -11 of a vector's norm, so a cosine changes by at most half of this tolerance.
_ROUNDING_SLACK = 2**-9

_SIMULATED_PAIRS = 4000
_VECTORS_PER_BATCH = 512


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Quantize 8-dimensional points to E8, which is the union of the D8 lattice and D8 shifted by 1/2."""
    integer = _nearest_d8(points)
    half_integer = _nearest_d8(points - 0.5) + 0.5
    integer_is_closer = np.square(points - integer).sum(axis=-1) <= np.square(
        points - half_integer
    ).sum(axis=-1)
    return np.where(integer_is_closer[..., None], integer, half_integer)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round to integers with an even sum. If the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.abs(error).argmax(axis=-1, keepdims=True) == np.arange(8)
    has_odd_sum = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + (is_max_error & has_odd_sum) * np.copysign(1, error)


def multiprobe_hashes(points: np.ndarray, num_probes: int) -> np.ndarray:
    """Hash each point's cell and its ``num_probes`` nearest neighbouring cells. ``points`` has shape (n, blocks, 8).

    The hash is linear in the lattice point, so a neighbour's hash is the cell's hash plus that of the root vector.
    """
    num_points, num_blocks, _ = points.shape
    coeffs = (
        splitmix64(np.arange(1, 8 * num_blocks + 1, dtype=np.uint64))
        .view(np.int64)
        .reshape(num_blocks, 8)
    )
    root_hashes = (coeffs @ (2 * E8_ROOTS).astype(np.int64).T).ravel()
    centres = nearest_e8(points)
    cell_hashes = [((2 * centres).astype(np.int64) * coeffs).sum(axis=(1, 2))]
    probe_scores = ((points - centres).reshape(-1, 8) @ E8_ROOTS.T).reshape(
        num_points, -1
    )
    for _ in range(num_probes):
        nearest_facet = probe_scores.argmax(axis=1)
        probe_scores[np.arange(num_points), nearest_facet] = -np.inf
        cell_hashes.append(cell_hashes[0] + root_hashes[nearest_facet])
    return np.column_stack(cell_hashes)


@dataclass(frozen=True)
class LatticeDedup:
    """Links vectors that have the same label and a float64 cosine similarity of at least ``threshold``.

    The number of hash tables is chosen so that a pair exactly at the threshold is found with probability ``recall``.
    More ``blocks`` make cells more selective, and more ``probes`` reduce the number of tables. Cells with more than
    ``bucket_rows`` vectors are split into blocks and still searched in full.
    """

    threshold: float = 0.98
    recall: float = 0.9999
    blocks: int = 4
    probes: int = 3
    bucket_rows: int = linking.BUCKET_ROWS
    block_rows: int = linking.BLOCK_ROWS
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold < 1 or not 0 < self.recall < 1 or self.blocks < 1:
            raise ValueError(
                "the threshold and the recall must lie between 0 and 1, and there must be a block"
            )

    @property
    def tables(self) -> int:
        """The number of hash tables needed to reach ``recall``, estimated by simulation.

        Gaussian projections of a close pair differ by Gaussian noise, so the estimate does not depend on the data.
        """
        rng = np.random.default_rng(self.seed)
        points = rng.uniform(0, 2, (_SIMULATED_PAIRS, self.blocks, 8))
        cells, noisy_cells = (
            multiprobe_hashes(p, self.probes)
            for p in (points, rng.normal(points, _THRESHOLD_SPREAD))
        )
        collisions = (
            (cells[:, :, None] == noisy_cells[:, None, :]).any(axis=(1, 2)).sum()
        )
        return math.ceil(
            math.log(1 - self.recall)
            / math.log(1 - (collisions + 1) / (_SIMULATED_PAIRS + 2))
        )

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Group rows of ``vec_id``, ``embedding`` and ``label`` into connected components of near duplicates.

        Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. ``n_links`` counts the other rows
        linked directly. ``component_id`` is the smallest id in the component, and ``kept`` is true if it equals the
        row's id.

        A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or has a null
        label. Vectors of different dimensions are never linked to each other. Repeated rows count as duplicates, and
        ``component_id`` is null only if all ids in the component are null. Extra columns are ignored, and empty input
        returns no rows.
        """
        inputs = embeddings.selectExpr(
            "vec_id",
            "cast(embedding AS array<double>) AS values",
            "string(label) AS label",
        )
        encoded = make_arrow_udf("space long, digest binary, payload binary")(
            _encode_vectors
        )("values", "label")
        rows = materialize(
            inputs.select("vec_id", encoded.alias("vector")).selectExpr(
                "vec_id AS id", "vector.*"
            )
        )
        nodes = linking.build_distinct_nodes(rows, "space", "payload").withColumn(
            "bytes", F.octet_length("payload")
        )
        vectors = nodes.select("node", "payload")

        hash_fn = partial(self._hash_vectors, tables=self.tables)
        members = materialize(
            map_batches(
                nodes.select("node", "space", "payload"),
                hash_fn,
                "bucket long, node long",
            )
        )
        members = join_lookups(
            members,
            Lookup(linking.find_candidate_buckets(members), "bucket"),
            how="inner",
        )
        exact_similarity = partial(_make_cosine_predicate, threshold=self.threshold)
        float16_vectors = vectors.withColumn(
            "payload", make_arrow_udf("binary")(_to_float16)("payload")
        )
        approx_similarity = partial(
            _make_cosine_predicate,
            threshold=self.threshold - _ROUNDING_SLACK,
            stored_as=np.float16,
        )
        groups = linking.find_candidate_groups(
            members, float16_vectors, approx_similarity, self.bucket_rows
        )
        links = linking.verify_links(
            groups, nodes, vectors, exact_similarity, self.block_rows
        )
        return linking.assign_duplicate_classes(
            rows.select("id", "digest"), nodes, links
        ).selectExpr(
            "id AS vec_id",
            "n_links",
            "class_id AS component_id",
            "id <=> class_id AS kept",
        )

    def _hash_vectors(self, batches: Batches, tables: int) -> Batches:
        scale = _THRESHOLD_SPREAD / math.sqrt(2 - 2 * self.threshold)
        for batch in batches:
            lengths = np.diff(flatten_bytes(batch["payload"])[1])
            for same_dim_batch in (
                batch.filter(lengths == length) for length in np.unique(lengths)
            ):
                nodes, spaces = columns(same_dim_batch, "node", "space")
                vectors = _vector_matrix(same_dim_batch["payload"])
                vectors = vectors * (
                    scale / np.linalg.norm(vectors, axis=1, keepdims=True)
                )
                for table in range(tables):
                    buckets = splitmix64(
                        splitmix64(self._cells(vectors, table) + table)
                        ^ spaces.view(np.uint64)[:, None]
                    )
                    yield pa.record_batch(
                        {
                            "bucket": buckets.view(np.int64).ravel(),
                            "node": np.repeat(nodes, self.probes + 1),
                        }
                    )

    def _cells(self, vectors: np.ndarray, table_index: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table_index])
        projection = rng.standard_normal((vectors.shape[1], 8 * self.blocks))
        # E8 has period 2 along each axis, so this random offset makes a point's position uniform within its cell.
        points = (vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)).reshape(
            -1, self.blocks, 8
        )
        chunks = np.split(
            points, range(_VECTORS_PER_BATCH, len(points), _VECTORS_PER_BATCH)
        )
        return np.concatenate(
            [multiprobe_hashes(chunk, self.probes) for chunk in chunks]
        ).view(np.uint64)


def _encode_vectors(vectors: pa.Array, labels: pa.Array) -> pa.Array:
    """Encode each vector as a struct of ``space``, ``digest`` and ``payload``, all null if the vector is invalid.

    ``space`` hashes the dimension and label, ``payload`` holds the vector's bytes, and ``digest`` hashes both.
    """
    encoded = []
    for vector, label in zip(
        vectors.to_numpy(zero_copy_only=False), labels.to_pylist()
    ):
        max_abs = (
            0 if vector is None or label is None else np.abs(vector).max(initial=0)
        )
        if 0 < max_abs < np.inf:
            # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
            payload = np.ldexp(vector, -math.frexp(max_abs)[1]).tobytes()
            space = hashlib.sha256(f"{len(vector)}:{label}".encode()).digest()
            digest = hashlib.sha256(space + payload).digest()[:16]
            encoded.append((int.from_bytes(space[:8], signed=True), digest, payload))
        else:
            encoded.append((None, None, None))
    return pa.array(
        encoded,
        pa.struct({"space": pa.int64(), "digest": pa.binary(), "payload": pa.binary()}),
    )


def _to_float16(payloads: pa.Array) -> pa.Array:
    return pa.array(
        [
            np.frombuffer(payload).astype(np.float16).tobytes()
            for payload in payloads.to_pylist()
        ]
    )


def _vector_matrix(payloads: pa.Array, stored_as: type = np.float64) -> np.ndarray:
    return (
        flatten_bytes(payloads)[0]
        .view(stored_as)
        .reshape(len(payloads), -1)
        .astype(np.float64, copy=False)
    )


def _make_cosine_predicate(
    payloads: pa.Array, threshold: float, stored_as: type = np.float64
) -> linking.PairPredicate:
    vectors = _vector_matrix(payloads, stored_as)
    norms = np.linalg.norm(vectors, axis=1)
    return (
        lambda left, right: vectors[left]
        @ vectors[right].T
        / np.outer(norms[left], norms[right])
        >= threshold
    )
