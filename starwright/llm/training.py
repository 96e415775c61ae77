"""Shared text classifier components: sparse features, bounded and sharded training samples, and linear models."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import (
    Columns,
    map_groups,
    parent_indices,
    slice_batches,
    make_text_udf,
    text_or_empty,
)
from starwright.operators.joins import lookup_join
from starwright.session import written

MAX_EXAMPLES = 30_000
SHARD_BYTES = 12 << 20


class Features(NamedTuple):
    """Sparse feature vectors for a batch of texts, in compressed sparse row (CSR) format."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


Featurizer = Callable[[pa.Array], Features]


@dataclass(frozen=True)
class Shard:
    """Training examples for one task, each with feature indices, feature values and a label."""

    number: int
    vectors: list[tuple[np.ndarray, np.ndarray]]
    labels: np.ndarray


@dataclass(frozen=True)
class Examples:
    """Materialized training sample whose ``rows`` have ``key``, ``label``, ``text`` and ``shard`` columns."""

    rows: DataFrame
    shards: int

    @classmethod
    def sample(
        cls,
        docs_df: DataFrame,
        labels: DataFrame,
        label: str,
        max_examples: int = MAX_EXAMPLES,
        shard_bytes: int = SHARD_BYTES,
    ) -> Examples:
        """Sample up to ``max_examples`` distinct, untruncated texts labelled 0 or 1 in ``labels[label]``.

        The tables are joined on ``doc_id``. Null IDs and other label values are ignored, and null text is treated
        as empty. Texts are deduplicated and take the majority label, or 1 on a tie. The texts with the lowest hashes
        are selected, so the sample is uniform and independent of IDs and partitioning.
        """
        texts_df = docs_df.select("doc_id", text_or_empty()).withColumn(
            "key", F.xxhash64("text")
        )
        valid_labels_df = labels.select(
            "doc_id", F.col(label).cast("double").alias("label")
        ).filter(F.col("label").isin(0, 1))
        text_sizes_df = texts_df.select(
            "doc_id", "key", F.octet_length("text").alias("bytes")
        )
        grouped_by_text = lookup_join(
            text_sizes_df, valid_labels_df.distinct(), "doc_id", "inner"
        ).groupBy("key", "bytes")
        majority_labels_df = grouped_by_text.agg(
            (F.avg("label") >= 0.5).cast("int").alias("label")
        )
        sampled_df = written(majority_labels_df.orderBy("key").limit(max_examples))
        n_shards = max(
            1, math.ceil((sampled_df.agg(F.sum("bytes")).first()[0] or 0) / shard_bytes)
        )
        examples_df = (
            texts_df.join(F.broadcast(sampled_df), "key")
            .select("key", "label", "text")
            .distinct()
        )
        return cls(
            written(
                examples_df.withColumn(
                    "shard", F.pmod("key", F.lit(n_shards)).cast("int")
                )
            ),
            n_shards,
        )

    def map_shards(
        self, featurize: Featurizer, func: Callable[[Shard], Columns], schema: str
    ) -> DataFrame:
        """Featurize each shard and apply ``func`` to it, processing shards in parallel."""

        def build_shard(group: pa.Table) -> Shard:
            group, vectors = group.sort_by("key"), []
            for batch in slice_batches(group.to_batches()):
                indices, values, offsets = featurize(batch["text"])
                vectors += zip(
                    np.split(indices, offsets[1:-1]), np.split(values, offsets[1:-1])
                )
            return Shard(group["shard"][0].as_py(), vectors, group["label"].to_numpy())

        def process_shard(group: pa.Table) -> Columns:
            result = func(build_shard(group))
            # The worker outlives the task and would otherwise retain a shard's worth of freed memory.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()
            return result

        # Partition directly by shard ID: hash partitioning could put two shards in one task and create a straggler.
        return map_groups(
            self.rows.repartitionById(self.shards, "shard"),
            ["shard"],
            process_shard,
            schema,
        )


@dataclass(frozen=True)
class LinearModel:
    """Logistic model over sparse features. ``indices`` are sorted and bounded by the size of the hash space."""

    featurize: Featurizer
    indices: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        features = self.featurize(texts)
        matched_positions = np.flatnonzero(
            np.isin(features.indices, self.indices, kind="table")
        )
        terms = (
            self.weights[
                np.searchsorted(self.indices, features.indices[matched_positions])
            ]
            * features.values[matched_positions]
        )
        return sigmoid(
            self.intercept
            + np.bincount(
                parent_indices(features.offsets)[matched_positions], terms, len(texts)
            )
        )

    def score(self, docs_df: DataFrame) -> Column:
        """Return a column that scores each document's full ``text`` from 0 to 1. Null text is treated as empty."""
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(self)
        score_udf = make_text_udf(
            docs_df.sparkSession,
            lambda texts: pa.array(broadcast_model.value.scores(texts)),
            "double",
        )
        return score_udf(text_or_empty())


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))
