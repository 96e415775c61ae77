"""Near-duplicate detection for embeddings: cross-polytope LSH candidates verified by exact cosine similarity.

Identical vectors are hashed once. Bucket keys are shuffled first, and vectors are joined in only where they collide.
Large buckets are split into tiles. Each tile emits link counts and a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import (
    Columns,
    flatten_list_array,
    build_list_array,
    map_partitions,
    run_offsets,
)
from starwright.llm.cross_polytope import CrossPolytopeLSH, unit_vectors
from starwright.operators.graphs import connected_components
from starwright.operators.joins import lookup_join
from starwright.session import written

THRESHOLD = 0.98
MISS_RATE = 1e-6
TILE = 512


def near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
    tile: int = TILE,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their ``embedding`` is at least
    ``threshold``. ``component_id`` is the smallest id in the row's connected component. There are no false positives;
    a pair exactly at the threshold is missed with a probability of about ``miss_rate``, and closer pairs less often.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different lengths are never linked. Duplicate rows are linked to each other. A row with a null
    id can be linked but is never kept. Other columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.struct(
        F.xxhash64("label", "embedding"),
        F.xxhash64(F.size("embedding"), "embedding", "label"),
    )
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("long"),
        "label",
        "embedding",
        F.when(is_valid, digest).alias("digest"),
    )
    valid_df = vectors_df.filter(F.isnotnull("digest"))
    aggregations = [
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("least"),
    ]
    distinct_df = valid_df.groupBy("digest", "label").agg(*aggregations)
    nodes_df = written(distinct_df.withColumn("node", F.monotonically_increasing_id()))

    group_sizes_df = nodes_df.groupBy(
        "label", F.size("embedding").alias("dimensions")
    ).count()
    max_group_size, max_dimensions = group_sizes_df.agg(
        F.max("count"), F.max("dimensions")
    ).first()
    index = CrossPolytopeLSH.tuned(
        max_group_size or 1, max_dimensions or 1, threshold, miss_rate
    )
    verify = partial(_verify_tiles, index.probes, threshold)
    matches_df = written(
        map_partitions(
            _build_tiles(nodes_df, index, tile),
            verify,
            "node long, root long, links long",
        )
    )

    link_counts_df = lookup_join(
        nodes_df.drop("embedding"),
        matches_df.groupBy("node").agg(F.sum("links").alias("links")),
        "node",
    )
    components_df = lookup_join(
        link_counts_df, connected_components(matches_df.select("node", "root")), "node"
    )
    components_df = components_df.withColumn(
        "component", F.coalesce("component", "node")
    )
    component_ids_df = lookup_join(
        components_df,
        components_df.groupBy("component").agg(F.min("least").alias("component_id")),
        "component",
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    result_df = lookup_join(
        valid_df.select("vec_id", "digest"), component_ids_df, "digest"
    ).select("vec_id", n_links, "component_id")
    invalid_df = vectors_df.filter(F.isnull("digest")).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return result_df.union(invalid_df).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )


def _build_tiles(nodes_df: DataFrame, index: CrossPolytopeLSH, tile: int) -> DataFrame:
    """Assign vectors to the cells (tiles) of each bucket's comparison grid, keeping each cell's rows contiguous.

    A cell holds query vectors that probe the bucket (``visits``) and member vectors indexed in it (``resides``).
    """
    vectors_df = nodes_df.select(
        "node",
        "copies",
        F.xxhash64("label", F.size("embedding")).alias("space"),
        "embedding",
    )
    schema = f"node long, copies long, space long, embedding {dict(nodes_df.dtypes)['embedding']}, keys array<long>"
    hashed_df = written(
        map_partitions(
            vectors_df.repartition("node"), partial(_add_bucket_keys, index), schema
        )
    )
    probes_df = hashed_df.select(
        "node", "space", F.posexplode("keys").alias("probe", "key")
    )
    flagged_probes_df = probes_df.withColumn(
        "at_home", F.col("probe") % index.probes == 0
    )
    aggregations = [
        F.count("*").alias("visitors"),
        F.count_if("at_home").alias("residents"),
    ]
    bucket_sizes_df = (
        flagged_probes_df.groupBy("space", "key")
        .agg(*aggregations)
        .filter("residents > 0 AND visitors > 1")
    )
    collisions_df = lookup_join(
        flagged_probes_df, bucket_sizes_df, ["space", "key"], "inner"
    )

    # Replicate each query across one row of its bucket's grid, and each member across one column.
    height = F.ceil(F.col("visitors") / tile)
    width = F.ceil(F.col("residents") / tile)
    grid_row = F.pmod(F.xxhash64("node"), height)
    grid_column = F.pmod(F.xxhash64("node"), width)
    row_cells = F.sequence(grid_row * width, (grid_row + 1) * width - 1)
    column_cells = F.when(
        F.col("at_home"), F.sequence(grid_column, height * width - 1, width)
    ).otherwise(F.array())
    candidates_df = lookup_join(collisions_df, hashed_df.drop("space"), "node", "inner")
    replicated_df = candidates_df.withColumn(
        "place", F.explode(F.array_union(row_cells, column_cells))
    )
    cells_df = replicated_df.select(
        "space",
        "key",
        "place",
        "node",
        "copies",
        "embedding",
        (F.floor(F.col("place") / width) == grid_row).alias("visits"),
        (F.col("at_home") & (F.col("place") % width == grid_column)).alias("resides"),
        F.slice("keys", 1, F.col("probe") - F.col("probe") % index.probes).alias(
            "earlier"
        ),
    )
    return cells_df.repartition("space", "key", "place").sortWithinPartitions(
        "key", "space", "place"
    )


def _add_bucket_keys(
    index: CrossPolytopeLSH, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for dimensions in np.unique(lengths):
            rows = batch.filter(lengths == dimensions)
            keys = index.buckets(unit_vectors(_to_matrix(rows["embedding"])))
            yield [
                *rows.columns,
                build_list_array(keys.ravel(), np.arange(len(rows) + 1) * keys[0].size),
            ]


def _verify_tiles(
    probes: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Verify every cell in a partition, buffering each batch's last cell because it may continue in the next batch."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        bounds = np.unique(
            np.concatenate(
                [
                    run_offsets(rows[name].to_numpy())
                    for name in ("space", "key", "place")
                ]
            )
        )
        *cells, last_cell = [
            rows.slice(start, end - start) for start, end in zip(bounds, bounds[1:])
        ]
        buffered = [last_cell]
        if cells:
            yield [
                np.concatenate(parts)
                for parts in zip(
                    *[_verify_cell(probes, threshold, cell) for cell in cells]
                )
            ]
    yield from (_verify_cell(probes, threshold, cell) for cell in buffered)


def _verify_cell(probes: int, threshold: float, cell: pa.RecordBatch) -> Columns:
    """Verify a cell's candidate pairs and return each linked node with its component root and link count.

    To avoid double counting, a pair counts only in the first table where its lower node probes the higher's bucket.
    """
    nodes = cell["node"].to_numpy()
    copies = cell["copies"].to_numpy()
    queries, members = [
        np.flatnonzero(cell[flag].to_numpy(zero_copy_only=False))
        for flag in ("visits", "resides")
    ]
    vectors = unit_vectors(_to_matrix(cell["embedding"]))
    earlier_keys = _to_matrix(cell["earlier"])
    is_match = (vectors[queries] @ vectors[members].T >= threshold) & (
        nodes[queries, None] < nodes[members]
    )
    src, dst = np.nonzero(is_match)
    src, dst = queries[src], members[dst]
    for table_start in range(0, earlier_keys.shape[1], probes):
        if len(src):
            is_new = (
                earlier_keys[src, table_start : table_start + probes]
                != earlier_keys[dst, table_start, None]
            ).all(axis=1)
            src, dst = src[is_new], dst[is_new]
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    linked = np.flatnonzero(link_counts)
    return [
        nodes[linked],
        nodes[_find_component_roots(len(nodes), src, dst)[linked]],
        link_counts[linked].astype(np.int64),
    ]


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        min_roots = np.minimum(roots[src], roots[dst])
        np.minimum.at(roots, src, min_roots)
        np.minimum.at(roots, dst, min_roots)
        roots = roots[roots]
    return roots


def _to_matrix(equal_length_lists: pa.Array) -> np.ndarray:
    values = flatten_list_array(equal_length_lists)[0]
    return values.reshape(
        len(equal_length_lists), len(values) // len(equal_length_lists)
    )
