"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into buckets of bounded size (the ``district`` column), and each bucket is bin-packed
independently by an island-model genetic algorithm with a ring topology. Each island is a Spark group; between
epochs, a shuffle migrates its best packing to the next island.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import (
    Columns,
    build_binary_array,
    map_group_pairs,
    map_groups,
    map_texts,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    text_or_empty,
)
from starwright.llm.genetic import Island
from starwright.llm.tokenizer import SharedCodec
from starwright.session import written

SEQUENCE_LENGTH = 2048

_SLICE_BYTES = 3 << 20
_PIECE = "_piece_number"
_GENOMES = (
    "district long, island int, lengths array<int>, genome array<int>, cost double"
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search budget per bucket. An island stops early once its packing is provably optimal."""

    district_size: int = 16_384
    islands: int = 4
    population: int = 4
    epochs: int = 3
    generations: int = 25
    seed: int = 0


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece containing only ``end_id``.
    Each row is treated as a separate document, regardless of its ``doc_id``. Other columns are ignored.
    """
    codec = SharedCodec(docs.sparkSession, tokenizer_file)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = codec.local.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_indices = parent_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        lengths = np.where(
            piece_indices == 0, (doc_lengths[doc_indices] - 1) % capacity + 1, capacity
        )
        bounds = lengths_to_offsets(lengths)
        starts = bounds[:-1] - bounds[piece_offsets[doc_indices]]
        return [
            batch["doc_id"].take(doc_indices),
            piece_indices,
            starts,
            lengths,
            build_binary_array(ids.view(np.uint8), 4 * bounds),
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        docs.select("doc_id", text_or_empty()), split_batch, schema, _SLICE_BYTES
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``, using as few sequences as the search can find.

    A ``length`` outside 1 to ``capacity`` fails the job. Existing ``sequence_id`` and ``offset`` columns are replaced
    and all others are preserved. Duplicate rows are packed separately, and empty input yields empty output.
    """
    length = F.col("length")
    validated_length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"lengths must be 1 to {capacity}")
    )
    columns = {"length": validated_length, _PIECE: F.monotonically_increasing_id()}
    materialized = written(pieces.drop("sequence_id", "offset").withColumns(columns))
    short_pieces = materialized.filter(length < capacity)
    num_buckets = max(1, math.ceil(short_pieces.count() / search.district_size))
    items = short_pieces.select(
        F.pmod(F.xxhash64(_PIECE), F.lit(num_buckets)).alias("district"),
        _PIECE,
        length.cast("int"),
    )
    best = _search_best_genomes(items, num_buckets, capacity, search)
    assignments = map_group_pairs(
        items,
        best,
        ["district"],
        _assign_sequence_offsets,
        f"{_PIECE} long, sequence_id long, offset long",
    )
    full_pieces = materialized.filter(length == capacity).withColumns(
        {"sequence_id": F.col(_PIECE), "offset": F.lit(0)}
    )
    return short_pieces.join(assignments, _PIECE).unionByName(full_pieces).drop(_PIECE)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    columns = {
        "ids": ids,
        "doc_ids": F.col("parts.doc_id"),
        "offsets": F.col("parts.offset"),
    }
    return packed.groupBy("sequence_id").agg(parts).withColumns(columns).drop("parts")


def _search_best_genomes(
    items: DataFrame, num_buckets: int, capacity: int, search: SearchConfig
) -> DataFrame:
    """Return each bucket's lowest-cost genome: the bin assignments of its items, in descending order of length."""
    lengths = items.groupBy("district").agg(
        F.sort_array(F.collect_list("length"), asc=False).alias("lengths")
    )
    island = F.explode(F.sequence(F.lit(0), F.lit(search.islands - 1))).alias("island")
    genomes = lengths.select(
        "district", island, "lengths", F.lit(None).cast("array<int>").alias("genome")
    )
    for epoch in range(search.epochs):
        # Genomes are small but expensive to evolve, so set the partition count to prevent size-based coalescing.
        partitioned = genomes.repartition(
            max(search.islands, num_buckets), "district", "island"
        )
        genomes = map_groups(
            partitioned,
            ["district", "island"],
            partial(run_epoch, capacity, search, epoch),
            _GENOMES,
        )
    return genomes.groupBy("district").agg(
        F.min(F.struct("cost", "genome"))["genome"].alias("genome")
    )


def run_epoch(
    capacity: int, search: SearchConfig, epoch: int, residents: pa.Table
) -> Columns:
    """Evolve one island, keeping its survivors and migrating a copy of its best genome to the next island."""
    bucket_id = residents["district"][0].as_py()
    island_id = residents["island"][0].as_py()
    lengths = residents["lengths"][0].values.to_numpy()
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([search.seed, bucket_id, island_id, epoch]),
    )
    # Sort so that task retries are deterministic regardless of input row order.
    genomes = sorted(
        (genome.values.to_numpy() for genome in residents["genome"].drop_null()),
        key=np.ndarray.tobytes,
    )
    survivors = island.evolve(
        genomes or island.founders(2), search.population, search.generations
    )
    target_islands = [*[island_id] * len(survivors), (island_id + 1) % search.islands]
    next_genomes = [*survivors, survivors[0]]
    return [
        [bucket_id] * len(next_genomes),
        target_islands,
        [lengths] * len(next_genomes),
        next_genomes,
        [island.cost(genome) for genome in next_genomes],
    ]


def _assign_sequence_offsets(items: pa.Table, best: pa.Table) -> Columns:
    """Assign each piece a sequence id and offset from the best genome.

    Each sequence reuses the id of its first piece, so ids are unique without coordination.
    """
    genome = best["genome"][0].values.to_numpy()
    bin_order = np.argsort(genome, kind="stable")
    items = items.sort_by([("length", "descending"), (_PIECE, "ascending")]).take(
        bin_order
    )
    bin_offsets = run_offsets(genome[bin_order])
    first_in_bin = bin_offsets[parent_indices(bin_offsets)]
    starts = lengths_to_offsets(items["length"].to_numpy())[:-1]
    return [
        items[_PIECE],
        items[_PIECE].take(first_in_bin),
        starts - starts[first_in_bin],
    ]
