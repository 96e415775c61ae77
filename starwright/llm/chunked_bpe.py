"""BPE encoding with chunk-level deduplication across documents, and BPE decoding.

Content-defined chunking with a rolling hash splits a passage into the same chunks wherever it occurs. Chunks
shared by several documents are encoded once for the whole corpus and joined back. Chunks can end mid-word, so
the text around each boundary is then re-encoded until the old and new token ids match.

Only documents that contain a shared chunk are shuffled. A size-bounded Bloom filter identifies them; false
positives cost time but never change the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starwright.llm.batches import (
    Columns,
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    map_partitions,
    map_texts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    text_or_empty,
)
from starwright.llm.tokenizer import Codec, SharedCodec, find_safe_split_points
from starwright.llm.words import hash_each
from starwright.operators.joins import lookup_join
from starwright.session import written

CHUNK_BYTES = 512
MAX_FILTER_WORDS = 1 << 23

_WINDOW = 16
_FILTER_BIT_FIELDS = (40, 46, 52, 58)
_SLICE_BYTES = 2 << 20
_ROWS_PER_DECODE = 256


@dataclass(frozen=True)
class Chunks:
    """Concatenated texts stored as UTF-8 ``data``, with text ``offsets`` and chunk ``bounds``."""

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, chunk_bytes: int) -> Chunks:
        """Split texts about every ``chunk_bytes``, at character boundaries where a 16-byte rolling hash is low."""
        data, offsets = flatten_binary_array(texts)
        # Reading each overlapping 8-byte window as an integer gives a base-256 rolling polynomial.
        half_windows = np.ndarray(
            max(len(data) - 7, 0), "<u8", data.tobytes(), strides=(1,)
        )
        hashes = (
            half_windows[:-8] * np.uint64(0x9E3779B97F4A7C15) + half_windows[8:]
        ) * np.uint64(0xBF58476D1CE4E5B9)
        splits = (
            np.flatnonzero(hashes[:-1] < np.uint64((2**64 - 1) // chunk_bytes))
            + _WINDOW
        )
        splits = splits[
            splits - offsets[np.searchsorted(offsets, splits, "right") - 1] >= _WINDOW
        ]
        # Never end a chunk on whitespace, because its tokenization depends on what follows.
        splits = splits[(data[splits] & 0xC0 != 0x80) & (data[splits - 1] > ord(" "))]
        splits = splits[
            np.diff(splits, prepend=-_WINDOW) >= min(_WINDOW, chunk_bytes // 4)
        ]
        return cls(data, offsets, np.union1d(splits, offsets))

    @property
    def strings(self) -> pa.Array:
        """The chunks of all texts as a string array."""
        return build_binary_array(self.data, self.bounds, pa.large_string())

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each chunk belongs to."""
        return parent_indices(np.searchsorted(self.bounds, self.offsets))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the substrings at the given byte ranges."""
        return build_binary_array(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
            pa.large_string(),
        )


def encode_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    decode: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and token ``ids``.

    The ids exactly match the tokenizer library's encoding of the whole text without special tokens. ``decode`` adds
    the ``decoded`` text in the same pass. Null or empty text produces no tokens. Rows are joined on their text
    digest, so null and duplicate document ids are safe. Other columns are ignored.
    """
    codec = SharedCodec(docs_df.sparkSession, tokenizer_file)
    texts_df = docs_df.select("doc_id", text_or_empty())
    finder = _SharedChunks(
        chunk_bytes, _build_shared_chunk_filter(texts_df, chunk_bytes)
    )

    def encode_chunks(batch: pa.RecordBatch) -> Columns:
        return [
            _digests(batch["text"]),
            build_list_array(*codec.local.encode(batch["text"])),
        ]

    def encode_texts(batch: pa.RecordBatch) -> Columns:
        ids = _encode(codec.local, Chunks.of(batch["text"], chunk_bytes), batch)
        return [batch["doc_id"], ids, *([codec.local.decode(ids)] if decode else [])]

    shared_chunks_df = map_texts(texts_df, finder.strings, "text string").distinct()
    encoded_chunks_df = map_texts(
        shared_chunks_df, encode_chunks, "chunk binary, ids array<int>", _SLICE_BYTES
    )
    doc_chunks_df = lookup_join(
        map_texts(texts_df, finder.uses, "digest binary, chunk binary").distinct(),
        encoded_chunks_df,
        "chunk",
        "inner",
    )
    reusable_df = doc_chunks_df.groupBy("digest").agg(
        F.collect_list(F.struct("chunk", "ids")).alias("reusable")
    )
    overlapping_docs_df = lookup_join(
        map_texts(texts_df, finder.sharing, "doc_id long, text string, digest binary"),
        reusable_df,
        "digest",
    )
    schema = "doc_id long, ids array<int>" + ", decoded string" * decode
    encoded_unshared_df = map_texts(
        texts_df,
        lambda batch: encode_texts(batch.filter(~finder.shares(batch))),
        schema,
        _SLICE_BYTES,
    )
    return encoded_unshared_df.unionByName(
        map_texts(overlapping_docs_df, encode_texts, schema, _SLICE_BYTES)
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return its ``doc_id`` and ``decoded`` text.

    Null and unknown token ids are skipped, and a null list decodes to an empty string.
    """
    codec = SharedCodec(encoded_df.sparkSession, tokenizer_file)

    def decode(batches):
        for batch in batches:
            for sub_batch in pa.table(batch).to_batches(_ROWS_PER_DECODE):
                yield [sub_batch["doc_id"], codec.local.decode(sub_batch["ids"])]

    return map_partitions(
        encoded_df.select("doc_id", "ids"), decode, "doc_id long, decoded string"
    )


def _encode(codec: Codec, chunks: Chunks, batch: pa.RecordBatch) -> pa.Array:
    """Look up pre-encoded chunks in the batch's ``reusable`` column, encode the rest and repair the boundaries."""
    if "reusable" not in batch.schema.names:
        return repair_chunk_boundaries(
            codec.encode, chunks, *codec.encode(chunks.strings)
        )
    cached = pc.list_flatten(batch["reusable"])
    source_indices = (
        pc.index_in(_digests(chunks.strings), cached.field("chunk"))
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    cache_misses = np.flatnonzero(source_indices < 0)
    source_indices[cache_misses] = len(cached) + np.arange(len(cache_misses))
    encoded = [
        build_list_array(*flatten_list_array(cached.field("ids"))),
        build_list_array(*codec.encode(chunks.strings.take(cache_misses))),
    ]
    return repair_chunk_boundaries(
        codec.encode,
        chunks,
        *flatten_list_array(pa.concat_arrays(encoded).take(source_indices)),
    )


def repair_chunk_boundaries(
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    chunks: Chunks,
    ids: np.ndarray,
    id_offsets: np.ndarray,
) -> pa.Array:
    """Reconstruct each text's token ids from the ``ids`` of its separately encoded chunks.

    A window around each chunk boundary is re-encoded and widened until its first and last ids match the chunks' ids
    at those positions; overlapping windows are merged. Windows end only at pre-tokenizer split points, which no BPE
    merge can cross, so a match there is exact rather than coincidental.
    """
    text_id_offsets = id_offsets[np.searchsorted(chunks.bounds, chunks.offsets)]
    inner_indices = np.flatnonzero(~np.isin(chunks.bounds, chunks.offsets))
    if not len(inner_indices):
        return build_list_array(ids, text_id_offsets)
    boundaries = chunks.bounds[inner_indices]
    splits = find_safe_split_points(chunks.data, chunks.offsets)
    padded_ids = np.append(ids, np.int32(-1))
    text_indices = np.searchsorted(chunks.offsets, boundaries) - 1
    split_indices = np.searchsorted(splits, boundaries)
    text_starts = chunks.offsets[text_indices]
    text_ends = chunks.offsets[text_indices + 1]
    radius = np.zeros(len(boundaries), np.int64)
    while True:
        byte_starts = np.minimum.accumulate(
            np.maximum(
                splits.take(split_indices - 1 - radius, mode="clip"), text_starts
            )[::-1]
        )[::-1]
        byte_ends = np.maximum.accumulate(
            np.minimum(splits.take(split_indices + radius, mode="clip"), text_ends)
        )
        window_offsets = run_offsets(
            lengths_to_offsets(byte_starts[1:] >= byte_ends[:-1])
        )
        first = window_offsets[:-1]
        last = window_offsets[1:] - 1
        new_ids, new_offsets = encode(
            chunks.between(byte_starts[first], byte_ends[last])
        )
        id_starts = id_offsets[inner_indices[first]] - np.diff(
            encode(chunks.between(byte_starts[first], boundaries[first]))[1]
        )
        id_ends = id_offsets[inner_indices[last]] + np.diff(
            encode(chunks.between(boundaries[last], byte_ends[last]))[1]
        )
        padded_new_ids = np.append(new_ids, -2)
        left_matches = (byte_starts[first] == text_starts[first]) | (
            padded_new_ids[new_offsets[:-1]] == padded_ids[id_starts]
        )
        right_matches = (byte_ends[last] == text_ends[last]) | (
            padded_new_ids[new_offsets[1:] - 1] == padded_ids[id_ends - 1]
        )
        converged = (left_matches & right_matches)[parent_indices(window_offsets)]
        if converged.all():
            break
        radius = np.where(converged, radius, 2 * radius + 1)

    unchanged_starts = np.append(0, id_ends)
    new_lengths = np.diff(new_offsets)
    span_starts = np.column_stack([unchanged_starts, len(ids) + new_offsets]).ravel()
    span_lengths = np.column_stack(
        [np.append(id_starts, len(ids)) - unchanged_starts, np.append(new_lengths, 0)]
    ).ravel()
    offset_shifts = lengths_to_offsets(new_lengths - (id_ends - id_starts))[
        np.searchsorted(byte_starts[first], chunks.offsets)
    ]
    return build_list_array(
        np.concatenate([ids, new_ids])[concat_ranges(span_starts, span_lengths)],
        text_id_offsets + offset_shifts,
    )


def _build_shared_chunk_filter(texts_df: DataFrame, chunk_bytes: int) -> Broadcast:
    """Build and broadcast a Bloom filter of duplicate chunks, using at most ``MAX_FILTER_WORDS`` 64-bit words."""
    keys_df = map_texts(texts_df, partial(_chunk_keys, chunk_bytes), "key long")
    duplicate_keys_df = written(
        keys_df.groupBy("key").count().filter("count > 1").select("key")
    )
    num_words = min(
        1 << (duplicate_keys_df.count() // 2).bit_length(), MAX_FILTER_WORDS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _FILTER_BIT_FIELDS
    )
    nonzero_words = (
        duplicate_keys_df.groupBy(F.col("key").bitwiseAND(num_words - 1))
        .agg(F.bit_or(F.expr(mask_sql)))
        .toArrow()
    )
    filter_words = np.zeros(num_words, np.int64)
    filter_words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return texts_df.sparkSession.sparkContext.broadcast(filter_words)


def _chunk_keys(chunk_bytes: int, batch: pa.RecordBatch) -> Columns:
    return [hash_each(Chunks.of(batch["text"], chunk_bytes).strings).view(np.int64)]


@dataclass(frozen=True)
class _SharedChunks:
    """Uses a Bloom filter to find a batch's shared chunks and the documents that contain them."""

    chunk_bytes: int
    bloom_filter: Broadcast

    def _find(self, batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        chunks = Chunks.of(batch["text"], self.chunk_bytes)
        filter_words = self.bloom_filter.value
        keys = hash_each(chunks.strings).view(np.int64)
        masks = np.bitwise_or.reduce(
            [1 << (keys >> shift & 63) for shift in _FILTER_BIT_FIELDS]
        )
        in_filter = filter_words[keys & len(filter_words) - 1] & masks == masks
        return chunks.strings.filter(in_filter), chunks.texts[in_filter]

    def strings(self, batch: pa.RecordBatch) -> Columns:
        return [self._find(batch)[0].unique()]

    def uses(self, batch: pa.RecordBatch) -> Columns:
        shared_chunks, text_indices = self._find(batch)
        return [_digests(batch["text"]).take(text_indices), _digests(shared_chunks)]

    def shares(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(self._find(batch)[1], minlength=len(batch)) > 0

    def sharing(self, batch: pa.RecordBatch) -> Columns:
        rows = batch.filter(self.shares(batch))
        return [rows["doc_id"], rows["text"], _digests(rows["text"])]


def _digests(strings: pa.Array) -> pa.Array:
    return pa.array(
        map(
            xxh3_128_digest,
            strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        ),
        pa.binary(),
    )
