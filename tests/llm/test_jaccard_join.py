import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from starwright.llm import jaccard_join
from starwright.llm.jaccard_join import (
    JaccardJoin,
    choose_prefix_lengths,
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from starwright.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    assert_matches_reference_sql,
    find_connected_components,
    documents,
    get_min_id,
    make_edge_case_documents,
    prose,
)
from tests.support import data_folder, sort_rows, collect_sorted_rows


def make_near_duplicates() -> list[tuple[int, str]]:
    """Apply successive random edits to a few base texts, so many pairs fall near any similarity threshold."""
    rng, texts = random.Random(0), []
    for seed, (length, num_variants) in enumerate(
        [(1, 4), (4, 10), (12, 25), (40, 40), (120, 90), (400, 30)]
    ):
        variants = [f"{prose(seed, length)} {prose(99, length // 3)}".split()]
        for _ in range(num_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(1 + length // 60 + 1)):
                position = rng.randrange(len(words) + 1)
                inserted = rng.choices(["new", "NEW", "É", "é"], k=rng.randrange(2))
                words[position : position + rng.randrange(3)] = inserted
            variants.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants[1:]]
    rng.shuffle(texts)
    return list(enumerate(texts))


def brute_force_join(rows, config):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        starts = range(max(len(words) - config.width, 0) + 1) if words else []
        shingle_sets.append(
            {tuple(words[start : start + config.width]) for start in starts}
        )
    threshold = Fraction(str(config.threshold))
    edges = []
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            edges.append((i, j))
    return shingle_sets, edges


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(5, 0.8, crowd=2, tile=4, sketch_cells=256),
        JaccardJoin(2, 0.96, most_matches=7),
    ],
    ids=str,
)
def test_components_match_brute_force(spark, join):
    rows = make_near_duplicates() + make_edge_case_documents()
    shingle_sets, edges = brute_force_join(rows, join)
    groups = find_connected_components(len(rows), edges)
    expected = [
        (row[0], len(shingles), get_min_id(rows[n][0] for n in group))
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]
    assert collect_sorted_rows(
        jaccard_components(documents(spark, rows), join)
    ) == sort_rows(expected)


def test_merges_large_near_duplicate_clusters_without_verifying_all_pairs(
    spark, monkeypatch
):
    def make_cluster(first_id, words):
        return [
            (first_id + n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 :]]))
            for n in range(300)
        ]

    def verify_spy(candidates_df, *args, verify=jaccard_join._verified):
        candidate_counts.append(candidates_df.count())
        return verify(candidates_df, *args)

    words = [f"w{n}" for n in range(400)]
    candidate_counts = []
    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rows = (
        make_cluster(0, words)
        + make_cluster(1000, words[:340])
        + make_cluster(2000, words[:290])
    )
    components_df = jaccard_components(documents(spark, rows), JaccardJoin(3, 0.9))
    assert collect_sorted_rows(components_df.groupBy("component_id").count()) == [
        (0, 300),
        (1000, 300),
        (2000, 300),
    ]
    assert sum(candidate_counts) < 8 * len(rows)


def test_pairs_and_class_membership_match_brute_force(spark, at_scale):
    rows = make_near_duplicates()
    config = JaccardJoin(3, 0.9, tile=8)
    pairs_df, members_df = jaccard_pairs(documents(spark, rows), config)
    edges = set(map(frozenset, collect_sorted_rows(pairs_df, "class_a", "class_b")))
    class_by_doc = dict(collect_sorted_rows(members_df))
    classes_by_pair = {
        pair: frozenset(class_by_doc[doc_id] for doc_id in pair)
        for pair in combinations(range(len(rows)), 2)
    }
    assert [
        pair
        for pair, classes in classes_by_pair.items()
        if len(classes) == 1 or classes in edges
    ] == brute_force_join(rows, config)[1]


def test_matches_pairs_at_threshold_but_not_below(spark):
    rows = [
        (n, " ".join(f"{stem}{i}" for i in range(n)))
        for stem, n in [("a", 90), ("a", 100), ("b", 98), ("b", 109)]
    ]
    components_df = jaccard_components(documents(spark, rows), JaccardJoin(1, 0.9))
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (90, 90),
        (98, 98),
        (100, 90),
        (109, 109),
    ]


def test_extends_prefixes_only_when_verification_cost_drops(spark):
    one_frequent_shingle = [(1, 3, 500)]
    rare_then_frequent = [(2, 0, 2), (2, 11, 9000), (2, 12, 9000)]
    postings_df = spark.createDataFrame(
        one_frequent_shingle + rare_then_frequent, "node long, place int, holders long"
    )
    sized_df = postings_df.selectExpr("*", "100L AS size")
    assert collect_sorted_rows(
        choose_prefix_lengths(sized_df, JaccardJoin(3, 0.9)), "node", "matches"
    ) == [(1, 2), (2, 1)]


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = [
        *make_near_duplicates(),
        *make_edge_case_documents(),
        (None, prose(909, 60)),
    ]
    groups = set(
        map(
            frozenset,
            find_connected_components(
                len(rows), brute_force_join(rows, JaccardJoin())[1]
            ),
        )
    )
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        min((rows[n] for n in group), key=lambda row: (row[0] is None, row[0]))
        for group in groups
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_no_components(spark):
    assert collect_sorted_rows(jaccard_components(documents(spark, []))) == []


def test_sample_groups_match_reference_sql(spark):
    assert_matches_reference_sql(spark, near_duplicate_groups, data_folder("sf0.01"))
