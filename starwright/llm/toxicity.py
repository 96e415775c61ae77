"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

The optimizer is FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Per-coordinate learning rates speed up training on rare words, and L1 regularization keeps almost every weight at
exactly zero. Shards of the sample are trained in parallel, and their optimizer states are averaged periodically.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from starwright.llm.batches import Columns
from starwright.llm.training import Examples, Features, LinearModel, Shard, sigmoid
from starwright.llm.words import Words, hash_ngrams, build_indicator_features

NGRAM_OFFSETS = ((0, 1), (0, 2), (0, 3))
STEM_LENGTHS = (4, 5, 6, 7)

# Unigrams use a separate bucket range to avoid hash collisions with the many rare n-grams.
_HASH_BUCKETS = 1 << 22
_BIAS_INDEX = 2 * _HASH_BUCKETS
# Most n-grams occur in only one text and could overfit, so they need more evidence to exceed the L1 threshold.
_NGRAM_VALUE = 0.3
_SHORT_TEXT_FEATURE_COUNT = 500
_MIN_SCALE = 0.5
# The prior log-odds assume a text is non-toxic. A model trained on no examples predicts this prior.
_PRIOR_MARGIN = -2.0


def word_gram_features(texts: pa.Array) -> Features:
    """Extract hashed features for lowercased words, stems, bigrams and skip-grams, plus a bias term.

    Spurious matches accumulate in long texts, so feature values are scaled down with length. The scale has a lower
    bound so that an insult in a long text is still detected.
    """
    words = Words.of_letters(texts)
    text_indices = words.texts
    lowercased = pc.utf8_lower(words.spellings)
    word_hashes = words.hashes(lowercased)
    word_lengths = pc.utf8_length(lowercased).to_numpy()[words.codes]
    feature_groups = [
        (np.full(len(texts), _BIAS_INDEX, np.uint64), np.arange(len(texts))),
        (word_hashes % _HASH_BUCKETS, text_indices),
    ]
    for stem_length in STEM_LENGTHS:
        stem_hashes = words.hashes(
            pc.utf8_slice_codeunits(lowercased, 0, stem_length)
        ) + np.uint64(stem_length)
        feature_groups.append(
            (
                stem_hashes[word_lengths > stem_length] % _HASH_BUCKETS,
                text_indices[word_lengths > stem_length],
            )
        )
    for ngram_offsets in NGRAM_OFFSETS:
        ngram_hashes, ngram_text_indices = hash_ngrams(
            word_hashes, text_indices, ngram_offsets
        )
        feature_groups.append(
            (
                _HASH_BUCKETS
                + (ngram_hashes + np.uint64(ngram_offsets[-1])) % _HASH_BUCKETS,
                ngram_text_indices,
            )
        )
    indices, offsets = build_indicator_features(feature_groups, len(texts))
    feature_counts = np.diff(offsets)
    scales = np.maximum(
        (1 + feature_counts / _SHORT_TEXT_FEATURE_COUNT) ** -0.25, _MIN_SCALE
    )
    values = np.repeat(scales.astype(np.float32), feature_counts)
    values[indices >= _HASH_BUCKETS] *= _NGRAM_VALUE
    values[indices == _BIAS_INDEX] = 1
    return Features(indices, values, offsets)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-proximal hyperparameters, named as in the paper.

    Training runs for ``mixings`` rounds. Each round makes ``epochs`` passes and then averages the shard states.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    mixings: int = 2
    epochs: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums ``z`` and the sums of squared gradients ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(self, state: pa.Table | None, seed: int, shard: Shard) -> Columns:
        """Train on one shard starting from ``state`` and return the updated state of features with nonzero weights."""
        z, n = np.zeros((2, _BIAS_INDEX + 1), np.float32)
        if state is not None:
            z[state["feature"].to_numpy()], n[state["feature"].to_numpy()] = (
                state["z"],
                state["n"],
            )
        rng = np.random.default_rng(seed)
        for _ in range(self.epochs):
            for example_index in rng.permutation(len(shard.labels)):
                indices, values = shard.vectors[example_index]
                old_z, old_n = z[indices], n[indices]
                weights = self.weights(old_z, old_n)
                gradient = values * np.float32(
                    sigmoid(_PRIOR_MARGIN + weights @ values)
                    - shard.labels[example_index]
                )
                n[indices] = new_n = old_n + gradient**2
                z[indices] = (
                    old_z
                    + gradient
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )
        active_indices = np.flatnonzero((z > self.l1) | (z < -self.l1))
        return [active_indices, z[active_indices], n[active_indices]]


def fit_toxicity(examples: Examples, learner: FtrlConfig = FtrlConfig()) -> LinearModel:
    """Train a model that predicts the probability of label 1, storing only nonzero weights.

    With no training examples, every text gets the same low score.
    """
    state = None
    mean_aggs = [
        (F.sum(name) / examples.shards).cast("float").alias(name) for name in ("z", "n")
    ]
    for round_index in range(learner.mixings):
        train_shard = partial(learner.learn, state, round_index)
        shard_states_df = examples.map_shards(
            word_gram_features, train_shard, "feature int, z float, n float"
        )
        averaged_df = (
            shard_states_df.groupBy("feature")
            .agg(*mean_aggs)
            .filter(F.abs("z") > learner.l1)
        )
        state = averaged_df.toArrow().sort_by("feature")
    weights = learner.weights(state["z"].to_numpy(), state["n"].to_numpy())
    return LinearModel(
        word_gram_features, state["feature"].to_numpy(), weights, _PRIOR_MARGIN
    )
