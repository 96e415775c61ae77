"""Text quality scoring with a support vector machine over naive Bayes features.

Implements NBSVM from Wang and Manning, "Baselines and Bigrams" (2012): n-gram indicators are scaled by their
class log-count ratios. The hinge loss is minimized by dual coordinate descent (Hsieh et al., 2008). Each shard
optimizes its own dual variables against the broadcast weights, and the updates are averaged (Jaggi et al., 2014).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from starwright.llm.batches import Columns, parent_indices, sum_vectors
from starwright.llm.training import Examples, Features, LinearModel, Shard, sigmoid
from starwright.llm.words import Words, hash_ngrams, build_indicator_features
from starwright.session import written

WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 2, 3, 4)

_WORD_BUCKETS = 1 << 19
_SHAPE_BUCKETS = 1 << 16
_BIAS_INDEX = _WORD_BUCKETS + _SHAPE_BUCKETS
_NUM_FEATURES = _BIAS_INDEX + 1
# A model trained on a single class predicts it with this margin. With no examples, texts default to high quality.
_PRIOR_MARGIN = 2.0


def ngram_features(texts: pa.Array) -> Features:
    """Build indicator features for lowercased token n-grams and word shape n-grams, plus a bias term.

    Each feature group is L2-normalized, and runs of punctuation count as tokens. Word shapes let signals such as
    all caps, markup and repeated words generalize to words and languages missing from the training data.
    """
    words = Words.of_letters(texts, marks=True)
    text_indices = words.texts
    tokens = words.hashes(pc.utf8_lower(words.spellings))
    shapes = words.hashes(_word_shapes(words.spellings))
    shapes[1:] += (tokens[1:] == tokens[:-1]) & (text_indices[1:] == text_indices[:-1])
    occurrences = [(np.full(len(texts), _BIAS_INDEX, np.uint64), np.arange(len(texts)))]
    for hashes, orders, bucket_offset, num_buckets in (
        (tokens, WORD_ORDERS, 0, _WORD_BUCKETS),
        (shapes, SHAPE_ORDERS, _WORD_BUCKETS, _SHAPE_BUCKETS),
    ):
        for order in orders:
            ngram_hashes, ngram_text_indices = hash_ngrams(
                hashes, text_indices, range(order)
            )
            occurrences.append(
                (bucket_offset + ngram_hashes % num_buckets, ngram_text_indices)
            )
    indices, offsets = build_indicator_features(occurrences, len(texts))
    feature_groups = (
        3 * parent_indices(offsets)
        + (indices >= _WORD_BUCKETS)
        + (indices == _BIAS_INDEX)
    )
    return Features(
        indices,
        np.bincount(feature_groups).astype(np.float32)[feature_groups] ** -0.5,
        offsets,
    )


def _word_shapes(tokens: pa.Array) -> pa.Array:
    """Map each token to its word shape, leaving punctuation unchanged."""
    shape_masks = {
        "9": pc.utf8_is_digit(tokens),
        "Aa": pc.utf8_is_title(tokens),
        "AA": pc.utf8_is_upper(tokens),
        "a": pc.utf8_is_alnum(pc.utf8_slice_codeunits(tokens, 0, 1)),
    }
    return pc.case_when(
        pc.make_struct(*shape_masks.values()), *shape_masks, tokens.cast(pa.string())
    )


@dataclass(frozen=True)
class DualDescentConfig:
    """Solver settings: the hinge loss penalty ``cost``, and ``mixings`` averaging rounds of up to ``epochs`` passes."""

    cost: float = 1.0
    mixings: int = 3
    epochs: int = 10
    tolerance: float = 0.01

    def improve(self, broadcast_state: Broadcast, shard: Shard) -> Columns:
        """Run dual coordinate descent on one shard and return the updates to its dual variables and the weights."""
        ratios, global_weights, duals_by_shard = broadcast_state.value
        initial_duals = duals_by_shard.get(shard.number, np.zeros(len(shard.labels)))
        weights = global_weights.copy()
        duals = initial_duals.copy()
        signed_vectors = [
            (idx, values * ratios[idx] * sign)
            for (idx, values), sign in zip(shard.vectors, _signed_labels(shard))
        ]
        rng = np.random.default_rng(shard.number)
        for _ in range(self.epochs):
            max_violation = 0.0
            for i in rng.permutation(len(duals)):
                indices, values = signed_vectors[i]
                gradient = weights[indices] @ values - 1
                step = (
                    min(max(duals[i] - gradient / (values @ values), 0), self.cost)
                    - duals[i]
                )
                if step:
                    duals[i] += step
                    weights[indices] += step * values
                    max_violation = max(max_violation, abs(gradient))
            if max_violation < self.tolerance:
                break
        return [
            [shard.number],
            [duals - initial_duals],
            [(weights - global_weights).astype(np.float32).tobytes()],
        ]


def fit_quality(
    examples: Examples,
    descent: DualDescentConfig = DualDescentConfig(),
    smoothing: float = 1.0,
) -> LinearModel:
    """Train a model that predicts the probability of label 1, calibrated with Platt scaling.

    If the examples contain only one label, the model always predicts it. With no examples, it predicts label 1.
    """
    distinct_labels = [
        row.label for row in examples.rows.select("label").distinct().collect()
    ]
    if len(distinct_labels) < 2:
        margin = -_PRIOR_MARGIN if distinct_labels == [0] else _PRIOR_MARGIN
        return LinearModel(ngram_features, np.zeros(0, np.int32), np.zeros(0), margin)
    ratios = log_count_ratios(examples, smoothing)
    weights = ratios * fit_svm_weights(examples, ratios, descent)
    broadcast_weights = examples.rows.sparkSession.sparkContext.broadcast(weights)
    scores = examples.map_shards(
        ngram_features, partial(_margins, broadcast_weights), "margin double, label int"
    ).toArrow()
    scores = scores.sort_by([("margin", "ascending"), ("label", "ascending")])
    slope, intercept = _fit_platt_scaling(
        scores["margin"].to_numpy(), scores["label"].to_numpy()
    )
    nonzero = np.flatnonzero(weights).astype(np.int32)
    return LinearModel(
        ngram_features,
        nonzero,
        (slope * weights[nonzero]).astype(np.float32),
        intercept,
    )


def log_count_ratios(examples: Examples, smoothing: float) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed relative frequency under label 1 to that under label 0."""
    # Materialize first: summing in the same stage would need a second Python worker per task.
    shard_counts = written(
        examples.map_shards(ngram_features, _class_counts, "vector binary")
    )
    counts = _sum_vector_column(shard_counts, 2 * _NUM_FEATURES).reshape(
        2, _NUM_FEATURES
    ) + np.float32(smoothing)
    negative, positive = np.log(counts / counts.sum(axis=1, keepdims=True))
    return np.append((positive - negative)[:_BIAS_INDEX], np.float32(1))


def fit_svm_weights(
    examples: Examples, ratios: np.ndarray, descent: DualDescentConfig
) -> np.ndarray:
    """Train a linear SVM on the features scaled by ``ratios`` and return its weights."""
    weights, duals = np.zeros(_NUM_FEATURES), {}
    for _ in range(descent.mixings):
        broadcast_state = examples.rows.sparkSession.sparkContext.broadcast(
            (ratios, weights, duals)
        )
        optimize_shard = partial(descent.improve, broadcast_state)
        updates = written(
            examples.map_shards(
                ngram_features,
                optimize_shard,
                "shard int, duals array<double>, vector binary",
            )
        )
        weights = weights + _sum_vector_column(updates, _NUM_FEATURES) / examples.shards
        dual_updates = updates.select("shard", "duals").collect()
        duals = {
            shard: duals.get(shard, 0) + np.array(delta) / examples.shards
            for shard, delta in dual_updates
        }
        broadcast_state.unpersist()
    return weights


def _signed_labels(shard: Shard) -> list[int]:
    return (2 * shard.labels - 1).tolist()


def _class_counts(shard: Shard) -> Columns:
    counts = np.zeros((2, _NUM_FEATURES), np.float32)
    for (indices, _), label in zip(shard.vectors, shard.labels):
        counts[label, indices] += 1
    return [[counts.tobytes()]]


def _margins(weights: Broadcast, shard: Shard) -> Columns:
    return [
        [weights.value[indices] @ values for indices, values in shard.vectors],
        shard.labels,
    ]


def _sum_vector_column(df: DataFrame, size: int) -> np.ndarray:
    def sum_partition(batches):
        vectors = (
            np.frombuffer(vector.as_py(), np.float32)
            for batch in batches
            for vector in batch["vector"]
        )
        return sum(vectors, np.zeros(size))

    return sum_vectors(df.select("vector"), sum_partition, size, np.float64).astype(
        np.float32
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to Platt's smoothed targets using damped Newton steps and return its slope and intercept."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
