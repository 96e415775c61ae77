import numpy as np
import pyarrow as pa
import pytest

from starwright.llm.cross_polytope import CrossPolytopeLSH, unit_vectors
from starwright.llm.embedding_dedup import near_duplicate_vectors
from starwright.llm.queries import embedding_groups
from tests.llm.corpus import find_connected_components, get_min_id, sample, table
from tests.support import data_folder, sort_rows, collect_sorted_rows


def embeddings(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )


def make_clustered_embeddings(dimensions):
    """Generate clusters with many pairs near 0.98 cosine similarity. The largest holds about a third of the rows."""
    rng, vectors = np.random.default_rng(dimensions), []
    for size in [200, 40, *[3] * 60, *[1] * 180]:
        centroid = unit_vectors(rng.standard_normal((1, dimensions)))
        cluster = (
            centroid + rng.standard_normal((size, dimensions)) * 0.15 / dimensions**0.5
        )
        vectors += (cluster * rng.uniform(0.1, 9, (size, 1))).tolist()
    vectors += vectors[:30]
    return [
        (int(vec_id), vector, int(vec_id % 7 == 0))
        for vec_id, vector in zip(rng.permutation(700), vectors)
    ]


def brute_force_dedup(rows, threshold=0.98):
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = [
        get_min_id(ids[list(component)])
        for component in find_connected_components(
            len(rows), zip(*np.triu(adjacency, 1).nonzero())
        )
    ]
    return sorted(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    )


@pytest.mark.parametrize(("dimensions", "tile"), [(64, 512), (100, 40), (3, 512)])
def test_neighbor_counts_and_components_match_brute_force(spark, dimensions, tile):
    rows = make_clustered_embeddings(dimensions)
    assert collect_sorted_rows(
        near_duplicate_vectors(embeddings(spark, rows), tile=tile)
    ) == brute_force_dedup(rows)


def test_edge_case_vectors_stay_singletons_and_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    singletons += [(22, [1.0, 2.0], 2), (23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1)]
    duplicates = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    expected = [(n, 0, n, True) for n, _, _ in singletons] + [
        (n, 3, 30, n == 30) for n, _, _ in duplicates
    ]
    assert collect_sorted_rows(
        near_duplicate_vectors(embeddings(spark, singletons + duplicates))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(near_duplicate_vectors(embeddings(spark, []))) == []


def test_rotations_preserve_angles_and_unrelated_vectors_rarely_collide():
    vectors = unit_vectors(np.random.default_rng(0).standard_normal((500, 50)))
    index = CrossPolytopeLSH(hashes=3)
    rotated = index.rotate(vectors)[:, 1, 2]
    assert np.allclose(rotated @ rotated.T, vectors @ vectors.T, atol=1e-5)
    assert (
        len(np.unique(index.buckets(vectors)))
        > 0.99 * 500 * index.tables * index.probes
    )


def test_tuning_uses_more_hashes_and_tables_for_larger_datasets():
    small_index, large_index = [
        CrossPolytopeLSH.tuned(num_vectors, 64, 0.98, 1e-6)
        for num_vectors in (10**3, 10**9)
    ]
    assert (
        small_index.hashes < large_index.hashes
        and small_index.tables < large_index.tables
    )


def test_embedding_groups_match_brute_force(spark):
    rows = [
        (row["vec_id"], row["embedding"], row["label"]) for row in sample("embeddings")
    ]
    assert collect_sorted_rows(
        embedding_groups(spark, data_folder("sf0.001"))
    ) == brute_force_dedup(rows)
