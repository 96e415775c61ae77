"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted in a global order, rarest first. Two sets with enough overlap must share a shingle in their
prefixes, and must share m shingles if the prefixes are extended by m - 1. Longer prefixes cost more to join but
leave fewer candidates to verify, so m is chosen per document from a cost estimate (Wang, Li and Feng, "Can We
Beat the Prefix Filtering?", 2012). Every candidate pair is verified against the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starwright.llm.batches import (
    Columns,
    map_texts,
    slice_batches,
    sum_vectors,
    text_or_empty,
)
from starwright.llm.words import Words, chained, distinct, hash_ngrams
from starwright.operators.graphs import connected_components
from starwright.operators.joins import lookup_join
from starwright.session import written

_SLICE_BYTES = 2 << 20
_PARITY_WORDS = 4
_MIN_STAR_MERGE_RATE = 0.05


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Documents match if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text with fewer than ``width`` words forms
    a single shingle. A null or blank text has no shingles and never matches.

    The remaining settings only affect performance: ``most_matches`` caps m, ``sketch_cells`` is the size of the
    frequency sketch used to order shingles, and ``tile`` limits the documents per shingle in one task. A shingle in
    more than ``crowd`` prefixes is a hot key, and its documents are first compared with a single pivot document.
    """

    width: int = 5
    threshold: float = 0.8
    most_matches: int = 4
    sketch_cells: int = 1 << 22
    crowd: int = 16
    tile: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the width at least 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def jaccard_components(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Duplicate rows are preserved. Rows with a null id still take part in matching, and ``component_id`` is null only
    if every id in the component is null. Other columns are ignored.
    """
    members = _assign_components(docs, join)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, component_ids, "group").select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Null ids sort last. Documents without words are not grouped and are only deduplicated by id and text.
    """
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("first")
    canonical_docs = _assign_components(docs, join).groupBy("group").agg(first)
    keys = canonical_docs.select(
        _row_key(F.col("first.doc_id"), F.col("first.text_key"))
    )
    rows = docs.select(
        F.struct("*").alias("row"), _row_key(F.col("doc_id"), _text_key())
    ).join(keys, "key", "semi")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("copy", row_number).filter("copy = 1").select("row.*")


def jaccard_pairs(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs (``class_a``, ``class_b``, ``similarity``) and a (``doc_id``, ``class``) mapping.

    Documents with identical shingle sets share a class. Large near-duplicate groups produce many pairs;
    ``jaccard_components`` finds the groups without enumerating them.
    """
    index = _PrefixIndex.build(docs, join)
    edges = (
        index.sparse_links()
        .union(
            index.links(
                index.matches_across(
                    _filter_cross_group_postings(_with_singleton_groups(index.crowded))
                )
            )
        )
        .distinct()
    )
    return edges.toDF("class_a", "class_b", "similarity"), index.members.select(
        "doc_id", F.col("node").alias("class")
    )


def _assign_components(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign each document to a connected component.

    Groups sharing a hot shingle are merged through pivot documents while the merge rate stays high enough.
    Only nodes that are still in different groups are then joined pairwise.
    """
    index = _PrefixIndex.build(docs, join)
    edges = index.sparse_links().union(
        index.links(index.matches_with_leaders(_with_singleton_groups(index.crowded)))
    )
    components = connected_components(edges.select("a", "b"))
    while True:
        cross_group = _filter_cross_group_postings(
            _with_group(index.crowded, components)
        )
        minority_postings = cross_group.filter(
            F.expr("group != largest") & (F.col("outsiders") > join.crowd)
        )
        if not (
            num_pending_groups := minority_postings.select("group").distinct().count()
        ):
            break
        edges = written(index.links(index.matches_with_leaders(minority_postings)))
        if edges.count() < _MIN_STAR_MERGE_RATE * num_pending_groups:
            break
        components = connected_components(edges.select("a", "b").union(components))
    edges = index.links(index.matches_across(cross_group))
    return _with_group(
        index.members, connected_components(edges.select("a", "b").union(components))
    )


def _with_singleton_groups(postings: DataFrame) -> DataFrame:
    return postings.withColumn("group", F.col("node"))


def _filter_cross_group_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings of shingles that span multiple groups.

    Adds each shingle's ``largest`` group and ``outsiders``, its number of postings outside that group.
    """
    largest_group = F.max_by("group", F.struct("count", "group")).alias("largest")
    minority_count = (F.sum("count") - F.max("count")).alias("outsiders")
    token_stats = (
        postings.groupBy("token", "group")
        .count()
        .groupBy("token")
        .agg(largest_group, minority_count)
    )
    return written(
        lookup_join(postings, token_stats.filter("outsiders > 0"), "token", "inner")
    )


def _with_group(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        lookup_join(df, components, "node")
        .withColumn("group", F.coalesce("component", "node"))
        .drop("component")
    )


def _text_key() -> Column:
    return F.unhex(F.md5(text_or_empty())).alias("text_key")


def _row_key(doc_id: Column, text_key: Column) -> Column:
    return F.concat(
        text_key, F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")
    ).alias("key")


@dataclass(frozen=True)
class _PrefixIndex:
    """Inverted index of the shingles shared by multiple prefixes. Identical shingle sets map to one ``node``.

    Postings of low-frequency shingles are already joined into ``sparse_matches``; those of hot shingles are in
    ``crowded``. ``texts`` holds the text of every node that can appear in a candidate pair.
    """

    join: JaccardJoin
    members: DataFrame
    sparse_matches: DataFrame
    sparse_candidates: DataFrame
    crowded: DataFrame
    texts: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, join: JaccardJoin) -> _PrefixIndex:
        texts = docs.select("doc_id", text_or_empty(), _text_key())
        schema = "doc_id long, text_key binary, n_shingles long, set_key binary, parity array<long>, prefix array<long>"
        signature_fn = partial(
            _compute_signatures, join, _frequency_ranks(texts.select("text"), join)
        )
        raw_signatures = map_texts(texts, signature_fn, schema, _SLICE_BYTES)
        signatures = written(
            raw_signatures.withColumn("row", F.monotonically_increasing_id())
        )
        non_empty_docs = signatures.filter("n_shingles > 0")
        first_values = [
            F.first(name).alias(name) for name in ("text_key", "parity", "prefix")
        ]
        classes = non_empty_docs.groupBy("set_key", F.col("n_shingles").alias("size"))
        nodes = written(classes.agg(F.min("row").alias("node"), *first_values))
        empty_docs = signatures.filter("n_shingles = 0").withColumn(
            "node", F.col("row")
        )
        members = lookup_join(
            non_empty_docs, nodes.select("set_key", "node"), "set_key"
        ).unionByName(empty_docs)

        postings = _build_postings(nodes, join)
        is_hot = F.col("holders") > join.crowd
        parities = nodes.select("node", "size", "parity")
        sparse = postings.filter(~is_hot).drop("uncommon")
        condition = F.expr("x.node < y.node") & _passes_positional_filter(join)
        matches = written(
            _count_matches(
                _as_join_side(sparse, "x")
                .join(_as_join_side(sparse, "y"), "token")
                .filter(condition),
                join,
            )
        )
        candidates = written(
            _filter_by_parity(_filter_by_match_count(matches), parities, join)
        )
        hot_postings = written(
            lookup_join(postings.filter(is_hot), parities.drop("size"), "node", "inner")
        )

        endpoints = candidates.select(
            F.explode(F.array("a", "b")).alias("node"), F.lit(False).alias("crowded")
        )
        candidate_nodes = (
            endpoints.union(hot_postings.select("node", F.lit(True)))
            .groupBy("node")
            .agg(F.max("crowded").alias("crowded"))
        )
        joined_texts = lookup_join(
            texts,
            nodes.select("node", "text_key").join(candidate_nodes, "node"),
            "text_key",
            "inner",
        )
        candidate_texts = written(
            joined_texts.select("node", "text", "crowded").distinct()
        )
        return cls(join, members, matches, candidates, hot_postings, candidate_texts)

    def matches_with_leaders(self, postings: DataFrame) -> DataFrame:
        """Match each shingle's nodes against its pivot, the node with the lowest fraction of uncommon shingles."""
        pivot_order = F.struct(
            F.col("y.uncommon") / F.col("y.size"), -F.col("y.size"), "y.node"
        )
        pivots = (
            _as_join_side(postings, "y")
            .groupBy("token")
            .agg(F.min_by("y", pivot_order).alias("y"))
        )
        condition = (
            F.expr("x.group != y.group")
            & _passes_positional_filter(self.join)
            & _passes_parity_filter(self.join)
        )
        return _count_matches(
            lookup_join(
                _as_join_side(postings, "x"), pivots, "token", "inner", condition
            ),
            self.join,
        )

    def matches_across(self, postings: DataFrame) -> DataFrame:
        """Match each shingle's nodes across groups with a salted join. The largest group is never joined to itself."""
        num_tiles = F.ceil(F.col("holders") / self.join.tile)
        replicated = postings.filter("group != largest").withColumn(
            "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
        )
        salted = postings.withColumn("tile", F.pmod(F.xxhash64("node"), num_tiles))
        is_canonical_order = F.expr("y.group = y.largest OR x.group < y.group")
        condition = (
            is_canonical_order
            & _passes_positional_filter(self.join)
            & _passes_parity_filter(self.join)
        )
        pairs = lookup_join(
            _as_join_side(replicated, "x", "tile"),
            _as_join_side(salted, "y", "tile"),
            ["token", "tile"],
            "inner",
            condition,
        )
        return _count_matches(pairs, self.join)

    def links(self, hot_matches: DataFrame) -> DataFrame:
        """Add sparse match counts to the given pairs, then return those that pass the count filter and verification."""
        materialized = written(hot_matches)
        matches = self.sparse_matches.join(materialized, ["a", "b"], "semi").union(
            materialized
        )
        return _verified(
            _filter_by_match_count(matches), self.texts.filter("crowded"), self.join
        )

    def sparse_links(self) -> DataFrame:
        """Return the verified pairs that have enough prefix matches without counting hot shingles."""
        return _verified(self.sparse_candidates, self.texts, self.join)


def _verified(candidates: DataFrame, texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the candidate pairs (``a``, ``b``) that meet the threshold, with their ``similarity``."""
    texts = texts.select("node", "text")
    with_left_text = lookup_join(candidates, texts.toDF("a", "text"), "a", "inner")
    with_both_texts = lookup_join(
        with_left_text, texts.toDF("b", "other"), "b", "inner"
    )
    return map_texts(
        with_both_texts,
        partial(_verify_candidates, join),
        "a long, b long, similarity double",
    )


def _build_postings(prefixes: DataFrame, join: JaccardJoin) -> DataFrame:
    postings = prefixes.select(
        "node", "size", F.posexplode("prefix").alias("place", "token")
    )
    shared_tokens = (
        postings.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_postings = written(lookup_join(postings, shared_tokens, "token", "inner"))
    return lookup_join(
        shared_postings,
        written(choose_prefix_lengths(shared_postings, join).drop("size")),
        "node",
        "inner",
    )


def _as_join_side(postings: DataFrame, side: str, *keys: str) -> DataFrame:
    return postings.select(
        "token",
        *keys,
        F.struct(*postings.drop("token", "holders", *keys).columns).alias(side),
    )


def _required_overlap_and_matches(join: JaccardJoin) -> tuple[Column, Column]:
    """Return the minimum set overlap and number of prefix matches required for postings ``x`` and ``y``."""
    numerator, denominator = join.ratio
    overlap = F.expr(
        f"({numerator} * (x.size + y.size) + {numerator + denominator - 1}) div {numerator + denominator}"
    )
    return overlap, F.least(F.greatest("x.matches", "y.matches"), overlap)


def _passes_positional_filter(join: JaccardJoin) -> Column:
    """Check whether set sizes and positions allow the shingle to be among the first shared by two similar sets."""
    overlap, matches = _required_overlap_and_matches(join)
    x, y = [
        (side["own"] <= side["size"] - overlap)
        & (side["place"] < side["size"] - overlap + matches)
        for side in map(F.col, "xy")
    ]
    return x & y


def _passes_parity_filter(join: JaccardJoin) -> Column:
    hamming_distance = " + ".join(
        f"bit_count(x.parity[{word}] ^ y.parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    return (
        F.expr(f"x.size + y.size - ({hamming_distance})")
        >= 2 * _required_overlap_and_matches(join)[0]
    )


def _filter_by_parity(
    candidates: DataFrame, parities: DataFrame, join: JaccardJoin
) -> DataFrame:
    for key, side in zip("ab", "xy"):
        candidates = lookup_join(
            candidates,
            parities.select("node", F.struct("size", "parity")).toDF(key, side),
            key,
        )
    return candidates.filter(_passes_parity_filter(join)).select("a", "b")


def _count_matches(pairs: DataFrame, join: JaccardJoin) -> DataFrame:
    pair_keys = [
        F.least("x.node", "y.node").alias("a"),
        F.greatest("x.node", "y.node").alias("b"),
    ]
    return pairs.groupBy(
        *pair_keys, _required_overlap_and_matches(join)[1].alias("needed")
    ).count()


def _filter_by_match_count(match_counts: DataFrame) -> DataFrame:
    totals = match_counts.groupBy("a", "b", "needed").agg(F.sum("count").alias("count"))
    return totals.filter("count >= needed").select("a", "b")


def choose_prefix_lengths(postings: DataFrame, join: JaccardJoin) -> DataFrame:
    """Choose the number of required prefix ``matches`` (m) with the lowest estimated cost for each node.

    Also returns ``own`` and ``uncommon``, the positions of the node's first shared and first hot shingle.

    The join cost of a prefix is the total length of its posting lists. A candidate must appear in m of those lists,
    and so in m - 1 besides the longest. This bounds the number of candidates, each costing a pass over both sets.
    """
    numerator, denominator = join.ratio
    max_unmatched = F.expr(f"size * {denominator - numerator} div {denominator}")
    costs = []
    for matches in range(1, join.most_matches + 1):
        fanout = F.when(
            F.col("place") < max_unmatched + matches, F.col("holders") - 1
        ).otherwise(0)
        probes = F.sum(fanout)
        candidates = (
            probes
            if matches == 1
            else F.least(probes / matches, (probes - F.max(fanout)) / (matches - 1))
        )
        cost = probes + 2 * F.col("size") * F.floor(candidates)
        costs.append(F.struct(cost.alias("cost"), F.lit(matches).alias("matches")))
    best_matches = F.array_min(F.array(*costs))["matches"].alias("matches")
    first_hot_position = F.min(
        F.when(F.col("holders") > join.crowd, F.col("place"))
    ).alias("uncommon")
    plans = postings.groupBy("node", "size").agg(
        best_matches, F.min("place").alias("own"), first_hot_position
    )
    return plans.filter(F.col("own") <= max_unmatched)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.between_blanks(texts)
    hashes = words.hashes(pc.ascii_lower(words.spellings))
    shingles, text_indices = hash_ngrams(hashes, words.texts, range(width))
    sets = np.split(shingles, np.searchsorted(text_indices, np.arange(1, len(texts))))
    word_counts = np.diff(words.offsets)
    for i in np.flatnonzero((word_counts > 0) & (word_counts < width)):
        sets[i] = reduce(chained, hashes[words.offsets[i] : words.offsets[i + 1], None])
    return [distinct(shingle_set) for shingle_set in sets]


def _frequency_ranks(texts: DataFrame, join: JaccardJoin) -> Broadcast:
    """Broadcast the frequency rank of each bucket in a corpus-wide shingle sketch. Any ordering gives exact results."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(join.sketch_cells, np.float32)
        for batch in slice_batches(batches, _SLICE_BYTES):
            buckets = (
                np.concatenate(_shingle_sets(batch["text"], join.width))
                % join.sketch_cells
            )
            np.add.at(counts, buckets.view(np.int64), np.float32(1))
        return counts

    counts = sum_vectors(texts, count_shingles, join.sketch_cells, np.float32)
    distinct_counts = distinct(counts)
    ranks = np.searchsorted(distinct_counts, counts).astype(
        np.min_scalar_type(len(distinct_counts))
    )
    return texts.sparkSession.sparkContext.broadcast(ranks)


def _compute_signatures(
    join: JaccardJoin, ranks: Broadcast, batch: pa.RecordBatch
) -> Columns:
    """Compute the size, digest, longest prefix and parity bitmap of each shingle set.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    numerator, denominator = join.ratio
    sets = _shingle_sets(batch["text"], join.width)
    bits = 64 * _PARITY_WORDS
    parities = []
    prefixes = []
    for shingles in sets:
        prefix_length = (
            len(shingles) * (denominator - numerator) // denominator + join.most_matches
        )
        prefix_indices = np.argsort(
            ranks.value[shingles % join.sketch_cells], kind="stable"
        )[:prefix_length]
        prefixes.append(shingles[prefix_indices].view(np.int64))
        parities.append(
            np.packbits(
                np.bincount((shingles % bits).view(np.int64), minlength=bits) & 1
            ).view(np.int64)
        )
    digests = [xxh3_128_digest(shingles) for shingles in sets]
    return [
        batch["doc_id"],
        batch["text_key"],
        list(map(len, sets)),
        digests,
        parities,
        prefixes,
    ]


def _verify_candidates(join: JaccardJoin, batch: pa.RecordBatch) -> Columns:
    def extract_shingles(text: pa.StringScalar) -> set[tuple[bytes, ...]]:
        words = text.as_buffer().to_pybytes().lower().split()
        return set(
            zip(*[words[start:] for start in range(min(join.width, len(words)))])
        )

    numerator, denominator = join.ratio
    pairs = zip(
        map(extract_shingles, batch["text"]), map(extract_shingles, batch["other"])
    )
    overlap, total = np.array(
        [(len(left & right), len(left) + len(right)) for left, right in pairs]
    ).T
    is_similar = denominator * overlap >= numerator * (total - overlap)
    return [
        batch["a"].filter(is_similar),
        batch["b"].filter(is_similar),
        (overlap / (total - overlap))[is_similar],
    ]
