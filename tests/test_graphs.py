import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from starwright.operators.graphs import (
    find_ancestors,
    bipartite_pagerank,
    connected_components,
)
from starwright.operators.overlaps import find_pairs_by_overlap, find_similar_pairs
from starwright.plans.reporting import to_dataframe
from tests.support import assert_same_rows, collect_sorted_rows


def test_connected_components_handles_chain_hub_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1300), 300)
    random_edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(45)]
    edges = [
        *pairwise(chain),
        *[(2999, leaf) for leaf in range(2000, 2200)],
        *random_edges,
        *random_edges[:5],
        (500, 500),
    ]

    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    result_df = connected_components(to_dataframe(spark, edges, "a bigint, b bigint"))
    assert collect_sorted_rows(result_df) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_chain_of_50k_edges_is_single_component(spark):
    edges_df = spark.range(50_000).withColumn("next", F.col("id") + 1)
    assert collect_sorted_rows(
        connected_components(edges_df).groupBy("component").count()
    ) == [(0, 50_000)]


def test_find_ancestors_handles_chains_cycles_and_missing_parents(spark):
    parents = {
        **{node: node - 1 for node in range(1, 20)},
        0: None,
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        40: 40,
        50: 99,
    }
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (node, ancestor, depth, parents[ancestor] not in parents)
            for depth, ancestor in enumerate(path)
        ]
    assert collect_sorted_rows(
        find_ancestors(
            to_dataframe(spark, list(parents.items()), "node bigint, parent bigint")
        )
    ) == sorted(expected)


@pytest.mark.parametrize("iterations", [0, 3, 6])
def test_bipartite_pagerank_matches_full_graph_power_iteration(spark, iterations):
    rng = random.Random(2)
    edges = {(rng.randrange(6), rng.randrange(15)) for _ in range(30)}
    arcs = [
        arc for a, b in edges for arc in ((("a", a), ("b", b)), (("b", b), ("a", a)))
    ]
    degrees = Counter(source for source, _ in arcs)
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(degrees)
            + 0.85 * sum(scores[src] / degrees[src] for src, dst in arcs if dst == node)
            for node in degrees
        }
    result_df = bipartite_pagerank(
        to_dataframe(spark, list(edges), "a bigint, b bigint"),
        "b",
        iterations=iterations,
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(node[1], degrees[node], scores[node]) for node in degrees if node[0] == "b"],
    )


@pytest.fixture(scope="module")
def sets():
    """Return small sets with near and exact duplicates, a high-frequency item and one large superset."""
    rng = random.Random(3)
    originals = [
        {*rng.sample(range(1, 60), rng.randrange(1, 12)), rng.choice([0, 0, 1])}
        for _ in range(50)
    ]
    near_duplicates = [
        {item for item in items if rng.random() < 0.9} | {rng.choice([0, 61])}
        for items in originals[:25]
    ]
    threshold_pair = [set(range(100, 110)), set(range(100, 107))]
    return dict(
        enumerate(
            [
                *originals,
                *near_duplicates,
                *[originals[0]] * 6,
                *threshold_pair,
                {0},
                {0},
                set(range(62)),
            ],
            start=-2,
        )
    )


def make_membership_df(spark, sets):
    return to_dataframe(
        spark,
        [(set_id, item) for set_id, items in sets.items() for item in items],
        "name bigint, item bigint",
    )


def pairwise_overlaps(sets):
    return [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
    ]


@pytest.mark.parametrize(("at_least", "tile_size"), [(1, 7), (3, 2), (5, 1000)])
def test_finds_all_pairs_meeting_min_overlap(spark, sets, at_least, tile_size):
    result_df = find_pairs_by_overlap(
        make_membership_df(spark, sets), at_least, tile_size
    )
    assert collect_sorted_rows(result_df) == [
        pair for pair in pairwise_overlaps(sets) if pair[-1] >= at_least
    ]


@pytest.mark.parametrize(
    ("threshold", "tile_size"), [("0.3", 3), ("0.7", 1000), ("1", 2)]
)
def test_finds_all_pairs_at_or_above_jaccard_threshold(
    spark, sets, threshold, tile_size
):
    scored_pairs = [
        (pair, Fraction(pair[4], pair[2] + pair[3] - pair[4]))
        for pair in pairwise_overlaps(sets)
    ]
    expected = [
        (*pair, float(score))
        for pair, score in scored_pairs
        if score >= Fraction(threshold)
    ]
    assert expected
    assert (
        collect_sorted_rows(
            find_similar_pairs(
                make_membership_df(spark, sets), float(threshold), tile_size
            )
        )
        == expected
    )


def test_item_shared_by_all_sets_does_not_cause_pair_explosion(spark):
    # A self-join of the 200,000 sets containing item -1 would produce 20 billion pairs.
    pair_id = F.floor(F.col("id") / 2)
    membership_df = spark.range(200_000).select(
        "id", F.explode(F.array(F.lit(-1), 2 * pair_id, 2 * pair_id + 1))
    )
    assert collect_sorted_rows(
        find_pairs_by_overlap(membership_df, 3).groupBy("shared").count()
    ) == [(3, 100_000)]
