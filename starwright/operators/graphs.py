"""Graph algorithms implemented as iterative joins and aggregations.

Adjacency lists are never collected into one row or task, so a high-degree node costs no more than its edges.
Intermediate results are checkpointed to shared storage, which truncates lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import lookup_join
from starwright.session import materialize, written

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (two columns) with the minimum node of its ``component``.

    The minimum nodes themselves are omitted. Uses the alternating large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), in which long chains shrink geometrically.
    """
    src_col, dst_col = edges.columns
    star_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    star_edges = written(star_edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(star_edges):
        star_edges = written(_run_small_star(_run_large_star(star_edges)))
    return star_edges.toDF("node", "component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _run_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges, _get_min_neighbours(edges).toDF("low", "least"), "low"
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _run_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        lookup_join(edges, _get_min_neighbours(edges), "high")
        .select(high, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    nodes = edges.select(
        F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
            "node", "is_high"
        )
    )
    return (
        nodes.groupBy("node")
        .agg((F.bool_or("is_high") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Return every ``node`` and ``ancestor`` pair, including self-pairs, with ``steps`` and an ``is_root`` flag.

    ``parents`` has one row per ``node`` with its ``parent``; a root's parent is null or unknown. Each
    pair appears once, even in cycles. The distance covered doubles with each iteration.
    """
    # ``beyond`` is the resolved parent of a path's last node, from which the path can be extended.
    edges = lookup_join(
        parents,
        parents.select(F.col("node").alias("parent"), F.col("node").alias("beyond")),
        "parent",
    )
    paths = written(
        edges.select(
            "node", F.col("node").alias("ancestor"), F.lit(0).alias("steps"), "beyond"
        )
    )
    depth = 1
    while not (
        frontier := paths.filter((F.col("steps") == depth - 1) & F.isnotnull("beyond"))
    ).isEmpty():
        next_hops = frontier.select("node", F.col("beyond").alias("via"))
        joined_df = lookup_join(
            next_hops, paths.withColumnRenamed("node", "via"), "via", "inner"
        )
        extended = joined_df.drop("via").withColumn("steps", F.col("steps") + depth)
        shortest = (
            paths.unionByName(extended)
            .groupBy("node", "ancestor", "beyond")
            .agg(F.min("steps").alias("steps"))
        )
        paths, depth = written(shortest), 2 * depth
    return paths.select(
        "node", "ancestor", "steps", F.isnull("beyond").alias("is_root")
    )


def bipartite_pagerank(
    edges: DataFrame, node_col: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of the nodes in ``node_col`` of distinct, undirected ``edges``.

    Every node starts with an equal score. In a bipartite graph one side's scores depend only on the
    other side's scores from the previous iteration, so each iteration computes just one side.
    """
    edges = materialize(edges)
    (other_col,) = [name for name in edges.columns if name != node_col]
    node_count = max(
        sum(edges.agg(F.count_distinct(node_col), F.count_distinct(other_col)).first()),
        1,
    )

    src_col, dst_col = (
        (node_col, other_col) if iterations % 2 == 0 else (other_col, node_col)
    )
    scores_df = edges.groupBy(src_col).agg(
        F.count("*").alias("degree"), F.lit(1 / node_count).alias("score")
    )
    new_score = ((1 - damping) / node_count + damping * F.sum("share")).alias("score")
    for iteration in range(1, iterations + 1):
        contribs_df = scores_df.select(
            src_col, (F.col("score") / F.col("degree")).alias("share")
        )
        scores_df = (
            lookup_join(edges, contribs_df, src_col)
            .groupBy(dst_col)
            .agg(F.count("*").alias("degree"), new_score)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores_df = materialize(scores_df)
        src_col, dst_col = dst_col, src_col
    return scores_df
