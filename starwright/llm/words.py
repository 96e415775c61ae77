"""Vectorized word tokenization and 64-bit n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starwright.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)

_BLANK, _LETTER, _MARK = 0, 1, 2
_CLASS_OF_BYTE = np.full(256, _LETTER, np.uint8)
_CLASS_OF_BYTE[list(string.whitespace.encode())] = _BLANK
_CLASS_OF_BYTE[list(string.punctuation.encode())] = _MARK
_SHORT_WORD_BYTES = 24
_LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. ``codes`` index into the distinct words in ``spellings``."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        data, offsets = flatten_binary_array(texts)
        return cls._runs(data, offsets, _CLASS_OF_BYTE[data] != _BLANK)

    @classmethod
    def of_letters(cls, texts: pa.Array, marks: bool = False) -> Words:
        """Split texts into alphanumeric runs in any script, also keeping punctuation runs if ``marks`` is set."""
        data, offsets = flatten_binary_array(texts)
        byte_classes = _CLASS_OF_BYTE[data]
        # In UTF-8, C2 is the lead byte for Latin-1 symbols, and E2 for general punctuation and symbols.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            byte_classes[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)
            ] = _MARK
        return cls._runs(
            data, offsets, byte_classes if marks else byte_classes == _LETTER
        )

    @classmethod
    def _runs(
        cls, data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
    ) -> Words:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word_byte = byte_classes.astype(bool)
        is_word = is_word_byte[boundaries[:-1]]
        encoded = build_binary_array(
            data[is_word_byte],
            lengths_to_offsets(np.diff(boundaries)[is_word]),
            pa.large_string(),
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries[:-1][is_word], offsets),
        )

    def hashes(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the hash of each word's entry in ``vocabulary``, which must be aligned with ``self.spellings``."""
        return hash_words(vocabulary)[self.codes]

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.offsets)


def hash_each(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word.

    Nearly all words are short enough for the vectorized path, which hashes eight bytes at a time.
    """
    data, offsets = flatten_binary_array(words)
    padded = np.pad(data, (0, _SHORT_WORD_BYTES))
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = lengths.astype(np.uint64)
    for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
        hashes = chained(
            hashes,
            uint64_windows[starts + byte_offset]
            & _LOW_BYTES[np.clip(lengths - byte_offset, 0, 8)],
        )
    long_word_indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    hashes[long_word_indices] = hash_each(words.take(long_word_indices))
    return hashes


def chained(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the sequence's next element, given in ``following``."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + following
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, ngram_offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each n-gram.

    ``ngram_offsets`` must increase from 0: (0, 1) gives bigrams, and (0, 2) gives skip-grams with a one-word gap.
    """
    n_ngrams = max(len(hashes) - ngram_offsets[-1], 0)
    ngram_hashes = hashes[:n_ngrams]
    for offset in ngram_offsets[1:]:
        ngram_hashes = chained(ngram_hashes, hashes[offset : offset + n_ngrams])
    in_same_text = (
        text_indices[:n_ngrams]
        == text_indices[ngram_offsets[-1] : ngram_offsets[-1] + n_ngrams]
    )
    return ngram_hashes[in_same_text], text_indices[:n_ngrams][in_same_text]


def build_indicator_features(
    feature_groups: Sequence[tuple[np.ndarray, np.ndarray]], n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct feature indices of each text and the per-text offsets.

    Each entry of ``feature_groups`` pairs an array of 31-bit feature indices with an array of text indices.
    """
    packed_pairs = distinct(
        np.concatenate(
            [
                text_indices << 32 | features.astype(np.int64)
                for features, text_indices in feature_groups
            ]
        )
    )
    return packed_pairs.astype(np.int32), np.searchsorted(
        packed_pairs, np.arange(n_texts + 1) << 32
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values using a plain sort, which is several times faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]
