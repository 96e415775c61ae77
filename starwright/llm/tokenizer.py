"""Batch encoding and decoding with a BPE tokenizer file from the ``tokenizers`` library.

BPE never merges across pre-tokenizer word boundaries, and words repeat heavily within a corpus. Texts are
therefore split at boundaries common to all supported pre-tokenizers, and each distinct word is encoded once.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starwright.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
)

CACHE_BYTES = 80 << 20
_BYTES_PER_ENTRY = 140
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")
_PROBE_TEXT = "It's 2024, isn't it?  Tabs\tand\n\nlines,\r\nhere \n é. Ünï\u00a0 code!! x.y #tag 中文。 end "


def _byte_set(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# Exclude control bytes, the space, and the UTF-8 lead bytes that can start a whitespace character (C2, E1 to E3).
_KNOWN_NON_WHITESPACE = ~_byte_set(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_LETTER = _byte_set(string.ascii_letters.encode())
_WORD_TERMINATOR = _byte_set(b'.,;:!?)"#$%&*')


def tokenizer_path(name: str) -> str:
    """Return the path to the named file in the directory set by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets, including text boundaries, where texts can be split without changing their token IDs."""
    split_mask = np.zeros(len(data) + 1, bool)
    non_whitespace_mask = np.append(_KNOWN_NON_WHITESPACE[data], False)
    non_whitespace_mask[offsets] = False
    last_newline_mask = (data == ord("\n")) & non_whitespace_mask[1:]
    split_mask[:-1] = (data == ord(" ")) & non_whitespace_mask[1:] | last_newline_mask
    split_mask[1:] |= last_newline_mask
    pre_terminator_indices = np.flatnonzero(_WORD_TERMINATOR[data[1:]])
    split_mask[pre_terminator_indices[_LETTER[data[pre_terminator_indices]]] + 1] = True
    split_mask[offsets] = True
    return np.flatnonzero(split_mask)


class Codec:
    """Tokenizer wrapper that caches token IDs per word. The cache is cleared when it exceeds ``CACHE_BYTES``."""

    def __init__(self, definition: str):
        self.library = _load_tokenizer(definition)
        self._model = self.library.model
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0
        self._plain_spelling = {
            ord(char): self._as_the_model_sees(char) for char in " " + _PLAIN_LETTERS
        }

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self.library.normalizer
        pre_tokenizer = self.library.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer is not None
            else text
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets, without adding special tokens."""
        data, offsets = flatten_binary_array(texts)
        split_points = find_safe_split_points(data, offsets)
        token_ids, token_offsets = self.encode_words(
            build_binary_array(data, split_points, pa.large_string())
        )
        return token_ids, token_offsets[np.searchsorted(split_points, offsets)]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-split words, returning token IDs and offsets in the same format as ``encode``."""
        if self._memo_bytes > CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        dictionary_array = words.dictionary_encode()
        distinct_words = dictionary_array.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._memo.get
        encoded = pa.array(
            [get_cached(word) or self._learn(word) for word in distinct_words],
            pa.large_binary(),
        )
        token_bytes, offsets = flatten_binary_array(
            encoded.take(dictionary_array.indices)
        )
        return token_bytes.view(np.int32), offsets // 4

    def _learn(self, word: str) -> bytes:
        if _PLAIN_WORD.fullmatch(
            word
        ):  # Fast path: pre-tokenizing and normalizing dominate runtime but do little here.
            token_ids = [
                token.id
                for token in self._model.tokenize(word.translate(self._plain_spelling))
            ]
        else:
            token_ids = self.library.encode(word, add_special_tokens=False).ids
        encoded = self._memo[word] = array("i", token_ids).tobytes()
        self._memo_bytes += _BYTES_PER_ENTRY + len(word) + len(encoded)
        return encoded

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text, keeping special tokens.

        Unknown IDs are skipped, and a null list decodes to an empty string.
        """
        (flat_ids, offsets), vocabulary = flatten_list_array(
            token_ids
        ), _get_vocabulary(self.library)
        in_vocabulary = (flat_ids >= 0) & (flat_ids < len(vocabulary))
        if not in_vocabulary.all():
            flat_ids = flat_ids[in_vocabulary].astype(np.int32)
            offsets = lengths_to_offsets(in_vocabulary)[offsets]
        if self.library.decoder is None:
            return pc.binary_join(
                build_list_array(vocabulary.take(flat_ids), offsets), " "
            )
        decoded = self.library.decode_batch(
            build_list_array(flat_ids, offsets).to_pylist(), skip_special_tokens=False
        )
        return pa.array(decoded, pa.string())


class SharedCodec:
    """Tokenizer definition that is read once and broadcast to executors, where each task builds its own ``Codec``.

    Raises ``ValueError`` if splitting a probe text at word boundaries changes its token IDs.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        codec = Codec(definition)
        probe_text = " ".join(
            [
                _PROBE_TEXT,
                *[
                    f"{token['content']} a"
                    for token in json.loads(definition)["added_tokens"]
                ],
            ]
        )
        if (
            codec.encode(pa.array([probe_text]))[0].tolist()
            != codec.library.encode(probe_text, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{path} does not encode words independently of their neighbours"
            )
        self._definition = spark.sparkContext.broadcast(definition)

    @cached_property
    def local(self) -> Codec:
        """The task-local codec. Its cache is released with the task, freeing worker memory for other operators."""
        return Codec(self._definition.value)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs one task per core.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _get_vocabulary(library: Tokenizer) -> pa.Array:
    return pa.array(
        map(library.id_to_token, range(library.get_vocab_size())), pa.string()
    )
