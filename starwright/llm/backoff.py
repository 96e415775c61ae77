"""Stupid Backoff language model scoring, implemented with joins.

The model follows Brants et al., "Large Language Models in Machine Translation" (2007). It is a hash-partitioned
table of n-gram counts and is never broadcast or collected. Scoring explodes the documents into n-grams,
joins them to that table and sums the words' log scores per document.

One row per n-gram would shuffle more than ten times the corpus size. Instead, documents are exploded in blocks,
each block's n-gram counts are pre-aggregated before the shuffle, which also prevents skew from frequent n-grams,
and those that belong to the same shard of the table are packed into one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import (
    Columns,
    build_binary_array,
    flatten_binary_array,
    build_list_array,
    map_group_pairs,
    map_groups,
    map_partitions,
    map_texts,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    text_or_empty,
)
from starwright.llm.count_rows import (
    KEY_BITS,
    SCHEMA,
    unpack_counts,
    unpack_keys,
    pack_counts,
    pack_rows,
    shard_offsets,
)
from starwright.llm.words import Words, hash_ngrams

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 4 << 20
TEXT_BYTES_PER_SHARD = 8 << 20

# Key of the empty n-gram, which stores the total word count.
_NO_WORDS = np.zeros(1, np.uint64)


@dataclass(frozen=True)
class NgramCounts:
    """A ``table`` of counts for n-grams of up to ``order`` words, packed into ``2 ** shard_bits`` rows.

    Words are lower-cased runs of letters and digits. N-grams are keyed by a hash whose width grows with the corpus,
    so that about one lookup in a million hits a hash collision. The table can be stored as Parquet.
    """

    table: DataFrame
    order: int
    shard_bits: int


def count_ngrams(
    docs: DataFrame, order: int = ORDER, shard_bytes: int = TEXT_BYTES_PER_SHARD
) -> NgramCounts:
    """Count all n-grams in the corpus. N-grams never span documents; null texts are empty, and duplicate rows count."""
    shard_bits = _shard_bits(docs, shard_bytes)
    return _counted(
        _explode_ngrams(_blocks(docs, BLOCK_BYTES), order, shard_bits),
        order,
        shard_bits,
        least=1,
    )


def score_documents(
    docs: DataFrame, counts: NgramCounts, backoff: float = BACKOFF
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score`` and ``perplexity`` for every row, using the given counts.

    A word's score is the relative frequency of the longest known n-gram ending in it, times ``backoff`` for each
    context word dropped. An out-of-vocabulary word gets a pseudocount of ``backoff``. A null text, or one without
    words, has a log score of 0 and a null perplexity. Ids may be null or duplicated; other columns are ignored.
    """
    blocks = _blocks(docs, BLOCK_BYTES)
    return _score_blocks(
        blocks,
        _explode_ngrams(blocks, counts.order, counts.shard_bits),
        counts,
        backoff,
        without_own=False,
    )


def score_leave_one_out(
    docs: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = TEXT_BYTES_PER_SHARD,
) -> DataFrame:
    """Score each document as ``score_documents`` does, using the counts of all the other rows of ``docs``.

    If a document's own counts were included, every n-gram would be known and the model would never back off.
    With them excluded, singleton n-grams are always unseen, so they can be pruned without changing any score.
    """
    shard_bits = _shard_bits(docs, shard_bytes)
    blocks = _blocks(docs, block_bytes)
    ngrams = _explode_ngrams(blocks, order, shard_bits)
    return _score_blocks(
        blocks,
        ngrams,
        _counted(ngrams, order, shard_bits, least=2),
        backoff,
        without_own=True,
    )


def _shard_bits(docs: DataFrame, shard_bytes: int) -> int:
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min((total_bytes // shard_bytes).bit_length(), 64 - KEY_BITS)


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Pack the documents into compressed blocks, sorting first so that task retries produce the same blocks."""

    def compress(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_binary_array(batch["text"])
        doc_ids = build_list_array(batch["doc_id"], np.array([0, len(batch)]))
        return [
            batch["row"][:1],
            doc_ids,
            [np.diff(offsets)],
            [zstandard.compress(data)],
        ]

    texts = docs.select("doc_id", text_or_empty()).sortWithinPartitions(
        "doc_id", "text"
    )
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    schema = "block long, doc_ids array<long>, lengths array<int>, compressed binary"
    return map_texts(numbered, compress, schema, block_bytes).repartition("block")


@dataclass(frozen=True)
class _NgramBlock:
    """A block's words, with the hash ``keys`` and document indices (``texts``) of its n-grams, one array per order."""

    words: Words
    keys: list[np.ndarray]
    texts: list[np.ndarray]

    @classmethod
    def read(
        cls, row: pa.Table | pa.RecordBatch, order: int, shard_bits: int
    ) -> _NgramBlock:
        data = np.frombuffer(
            zstandard.decompress(row["compressed"][0].as_buffer()), np.uint8
        )
        words = Words.of_letters(
            build_binary_array(
                data,
                lengths_to_offsets(row["lengths"][0].values.to_numpy()),
                pa.large_string(),
            )
        )
        word_hashes = words.hashes(pc.utf8_lower(words.spellings))
        doc_indices = words.texts
        keys, ngram_doc_indices = zip(
            *[
                hash_ngrams(word_hashes, doc_indices, range(length))
                for length in range(1, order + 1)
            ]
        )
        return cls(
            words,
            [hashes >> np.uint64(64 - KEY_BITS - shard_bits) for hashes in keys],
            list(ngram_doc_indices),
        )


def _explode_ngrams(blocks: DataFrame, order: int, shard_bits: int) -> DataFrame:
    """Return each block's distinct n-grams and their counts, partitioned by shard like the count table."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            block = _NgramBlock.read(row, order, shard_bits)
            keys = np.sort(np.concatenate([_NO_WORDS, *block.keys]))
            runs = run_offsets(keys)
            counts = np.diff(runs)
            counts[0] = len(block.words.codes)
            columns = pack_rows(keys[runs[:-1]], counts)
            yield [pa.repeat(row["block"][0], len(columns[0])), *columns]

    return map_partitions(blocks, explode, f"block long, {SCHEMA}").repartition("shard")


def _counted(ngrams: DataFrame, order: int, shard_bits: int, least: int) -> NgramCounts:
    def sum_counts(rows: pa.Table) -> Columns:
        keys = unpack_keys(rows)
        sort_indices = np.argsort(keys, kind="stable")
        run_starts = run_offsets(keys[sort_indices])[:-1]
        totals = np.add.reduceat(unpack_counts(rows)[sort_indices], run_starts)
        return pack_rows(
            keys[sort_indices[run_starts[totals >= least]]], totals[totals >= least]
        )

    return NgramCounts(
        map_groups(ngrams, ["shard"], sum_counts, SCHEMA), order, shard_bits
    )


def _score_blocks(
    blocks: DataFrame,
    ngrams: DataFrame,
    counts: NgramCounts,
    backoff: float,
    without_own: bool,
) -> DataFrame:
    joined = map_group_pairs(
        ngrams,
        counts.table,
        ["shard"],
        _lookup_counts,
        "block long, shard int, counts binary",
    )
    score_block = partial(
        _sum_per_document, counts.order, counts.shard_bits, backoff, without_own
    )
    scores = map_group_pairs(
        blocks,
        joined,
        ["block"],
        score_block,
        "doc_id long, n_words long, log10_score double",
    )
    return scores.withColumn(
        "perplexity", F.pow(10, F.try_divide(-F.col("log10_score"), "n_words"))
    )


def _lookup_counts(ngrams: pa.Table, table: pa.Table) -> Columns:
    """Look up each n-gram's count, defaulting to 0. Keys are omitted because they can be recomputed from the block."""
    lookup_keys = unpack_keys(ngrams)
    table_keys = unpack_keys(table)
    positions = np.searchsorted(table_keys, lookup_keys)
    counts = np.where(
        np.append(table_keys, _NO_WORDS)[positions] == lookup_keys,
        np.append(unpack_counts(table), 0)[positions],
        0,
    )
    return [
        ngrams["block"],
        ngrams["shard"],
        pack_counts(counts, shard_offsets(ngrams)),
    ]


def _sum_per_document(
    order: int,
    shard_bits: int,
    backoff: float,
    without_own: bool,
    row: pa.Table,
    joined: pa.Table,
) -> Columns:
    block = _NgramBlock.read(row, order, shard_bits)
    key_counts = unpack_counts(joined.sort_by("shard"))
    doc_indices = block.words.texts
    doc_lengths = np.diff(block.words.offsets)
    word_positions = np.arange(len(doc_indices)) - block.words.offsets[doc_indices]
    unigram_counts, *higher_order_counts = _occurrence_counts(
        block, key_counts, without_own
    )
    scores = np.maximum(unigram_counts, backoff) / np.maximum(
        key_counts[0] - doc_lengths[doc_indices] * without_own, 1
    )
    context_counts = unigram_counts
    for context_length, counts in enumerate(higher_order_counts, 1):
        ends = np.flatnonzero(word_positions >= context_length)
        frequencies = counts / np.maximum(context_counts[ends - 1], counts.clip(1))
        scores[ends] = np.where(counts > 0, frequencies, backoff * scores[ends])
        context_counts = np.zeros_like(unigram_counts)
        context_counts[ends] = counts
    return [
        row["doc_ids"][0].values,
        doc_lengths,
        np.bincount(doc_indices, np.log10(scores), len(doc_lengths)),
    ]


def _occurrence_counts(
    block: _NgramBlock, key_counts: np.ndarray, without_own: bool
) -> list[np.ndarray]:
    """Return the count for each n-gram occurrence, given ``key_counts`` for the block's sorted distinct keys."""
    keys = np.concatenate([_NO_WORDS, *block.keys])
    sort_indices = np.argsort(keys, kind="stable")
    runs = run_offsets(keys[sort_indices])
    counts = np.repeat(key_counts, np.diff(runs))
    if without_own:
        doc_indices = np.concatenate([[0], *block.texts], dtype=np.int32)[sort_indices]
        in_doc_counts = np.diff(run_offsets(parent_indices(runs) << 32 | doc_indices))
        counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts[sort_indices] = counts.copy()
    return np.split(
        counts[1:],
        lengths_to_offsets([len(ngram_keys) for ngram_keys in block.keys])[1:-1],
    )
