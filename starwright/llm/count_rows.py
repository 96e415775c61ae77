"""Compact serialization of hashed keys and their counts, with many entries per row at about five bytes each.

A key's leading bits select its ``shard``. The ``high`` byte of the remaining 40 bits is stored in a separate column,
where sorted keys produce long runs that compress well in the shuffle. ``counts`` are base-128 varints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starwright.llm.batches import (
    Columns,
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    run_offsets,
)

KEY_BITS = 40
SCHEMA = "shard int, high binary, low binary, counts binary"


def pack_rows(keys: np.ndarray, counts: np.ndarray) -> Columns:
    """Pack sorted ``keys`` and their ``counts`` into one ``SCHEMA`` row per non-empty shard."""
    shards = (keys >> np.uint64(KEY_BITS)).astype(np.int32)
    offsets = run_offsets(shards)
    high = (keys >> np.uint64(32)).astype(np.uint8)
    low = keys.astype("<u4").view(np.uint8)
    return [
        shards[offsets[:-1]],
        build_binary_array(high, offsets),
        build_binary_array(low, 4 * offsets),
        pack_counts(counts, offsets),
    ]


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode ``counts`` into a binary column whose rows start at the given offsets."""
    byte_lengths = np.searchsorted(1 << np.arange(7, 63, 7), counts, "right") + 1
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(counts):
        has_more = counts > 127
        data[positions] = counts & 127 | has_more << 7
        counts = counts[has_more] >> 7
        positions = positions[has_more] + 1
    return build_binary_array(data, byte_offsets[offsets])


def shard_offsets(table: pa.Table) -> np.ndarray:
    """Return the offsets of the rows within the unpacked key array."""
    return flatten_binary_array(table["high"])[1]


def unpack_keys(table: pa.Table) -> np.ndarray:
    """Unpack the keys of all rows into a single array."""
    high, offsets = flatten_binary_array(table["high"])
    shards = np.repeat(table["shard"].to_numpy().astype(np.uint64), np.diff(offsets))
    return (shards << np.uint64(8) | high) << np.uint64(32) | flatten_binary_array(
        table["low"]
    )[0].view("<u4")


def unpack_counts(table: pa.Table) -> np.ndarray:
    """Decode the varint counts of all rows into a single array."""
    data = flatten_binary_array(table["counts"])[0]
    starts = np.append(0, np.flatnonzero(data < 128) + 1)[:-1]
    counts = (data[starts] & 127).astype(np.int64)
    pending = np.flatnonzero(data[starts] > 127)
    byte_index = 1
    while len(pending):
        next_bytes = data[starts[pending] + byte_index]
        counts[pending] |= (next_bytes & 127).astype(np.int64) << 7 * byte_index
        pending = pending[next_bytes > 127]
        byte_index = byte_index + 1
    return counts
