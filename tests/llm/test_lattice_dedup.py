import numpy as np

from fleetlens.llm.lattice_dedup import (
    E8_ROOTS,
    LatticeDedup,
    nearest_e8,
    multiprobe_hashes,
)
from fleetlens.llm.queries import read_corpus_table, embedding_duplicates
from fleetlens.operators.frames import create_literal_df
from tests.llm.support import brute_force_components, add_conflicting_columns
from tests.support import sort_rows, collect_sorted


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        create_literal_df(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )


def expected_components(rows):
    normalized = [
        (vec_id, (label, np.array(vector) / np.linalg.norm(vector)))
        for vec_id, vector, label in rows
    ]
    return sort_rows(
        brute_force_components(
            normalized, lambda a, b: a[0] == b[0] and a[1] @ b[1] >= 0.98
        )
    )


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-4, 4, (2000, 8))
    nearest = nearest_e8(points)
    assert len(E8_ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T).max() <= 1


def test_first_probe_is_cell_across_nearest_voronoi_boundary():
    inside, outside = (
        np.array([[np.zeros(8), scale * E8_ROOTS[200]]]) for scale in (0.49, 0.51)
    )
    assert (
        multiprobe_hashes(inside, 1)[0].tolist()
        == multiprobe_hashes(outside, 1)[0, ::-1].tolist()
    )


def test_links_only_pairs_above_similarity_threshold(spark):
    rng, rows = np.random.default_rng(1), []
    for pair_id in range(400):
        vector = rng.standard_normal(64)
        neighbour = make_vector_at_cosine(
            vector, 0.980001 if pair_id % 2 else 0.979999, rng
        )
        rows += [
            (2 * pair_id, vector.tolist(), pair_id % 3),
            (2 * pair_id + 1, neighbour.tolist(), pair_id % 3),
        ]
    actual = collect_sorted(
        LatticeDedup().components(make_embeddings_df(spark, rows)), "vec_id", "n_links"
    )
    assert actual == [(vec_id, vec_id // 2 % 2) for vec_id in range(800)]


def test_finds_all_links_with_skewed_buckets_duplicates_and_chains(
    spark, without_broadcasts
):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(32)
    chain = [rng.standard_normal(32)]
    for _ in range(60):
        chain.append(make_vector_at_cosine(chain[-1], 0.985, rng))
    vectors = (
        [make_vector_at_cosine(centre, rng.uniform(0.975, 1), rng) for _ in range(150)]
        + [centre] * 100
        + chain
    )
    rows = [
        (int(vec_id), vector.tolist(), 0)
        for vec_id, vector in zip(rng.permutation(400), vectors)
    ]
    components_df = LatticeDedup(bucket_rows=32, block_rows=16).components(
        make_embeddings_df(spark, rows)
    )
    assert collect_sorted(components_df) == expected_components(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    singletons = [
        *((vector, 1) for vector in invalid_vectors),
        *[([1.0, 2.0], None)] * 2,
        ([1.0, 2.0], 2),
        ([1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (50, [1.0, 2.0], 1),
        (50, [1.0, 2.0], 1),
        (51, [3e300, 6e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons)] + duplicates
    assert collect_sorted(
        LatticeDedup().components(make_embeddings_df(spark, rows))
    ) == sort_rows(
        [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
        + [
            (50, 3, 50, True),
            (50, 3, 50, True),
            (51, 3, 50, False),
            (None, 3, 50, False),
        ]
    )


def test_handles_empty_input(spark):
    assert LatticeDedup().components(make_embeddings_df(spark, [])).count() == 0


def test_corpus_components_match_brute_force(spark, corpus):
    rows = read_corpus_table(spark, corpus, "embeddings").collect()
    assert collect_sorted(embedding_duplicates(spark, corpus)) == expected_components(
        rows
    )
