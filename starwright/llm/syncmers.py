"""Document fingerprinting with closed syncmers, using only built-in DataFrame functions.

A k-mer is a closed syncmer if its length-s substring (s-mer) with the smallest hash is the first or the last one
(Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers", 2021). Selection depends only
on the k-mer, so a passage has the same anchors in any context. At least one of any k - s consecutive k-mers is
selected. Lengths and positions are in UTF-8 bytes, which Spark can slice from a long text in constant time.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEX_DIGITS = 8


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer extractor that selects about 2 in every k - s + 1 positions as anchors.

    A non-empty text with no syncmer gets a single anchor covering the full text.
    """

    k: int = 20
    s: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def explode(
        self, df: DataFrame, text: Column, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per anchor, with ``keep_cols``, ``position``, ``anchor`` and ``end``.

        Each text's anchors are preceded by a sentinel row at position -1 with a null anchor.

        Positions are exploded into rows because Spark does not generate code for comparisons on array elements.
        The comparisons short-circuit at the first smaller s-mer, after three or four on average, and rejected
        positions are never materialized.
        """
        text_bytes = F.col("_bytes")
        start = F.col("position") + 1
        df = df.select(
            *keep_cols, F.coalesce(text, F.lit("")).cast("binary").alias("_bytes")
        )
        df = df.withColumn("_whole", self._has_no_syncmer(text_bytes))
        use_full_text = F.col("_whole")
        last_position = F.when(
            use_full_text, F.least(F.length(text_bytes) - 1, F.lit(0))
        ).otherwise(F.length(text_bytes) - self.k)
        df = df.withColumn("position", F.explode(F.sequence(F.lit(-1), last_position)))
        first_hash, *inner_hashes, last_hash = self._substring_hashes(text_bytes, start)
        # Use explode so that the optimizer does not inline the two hashes into every comparison.
        df = df.withColumn("_edge", F.explode(F.array(F.least(first_hash, last_hash))))
        is_closed = reduce(
            operator.and_,
            [F.col("_edge") <= inner_hash for inner_hash in inner_hashes],
            F.lit(True),
        )
        width = F.when(use_full_text, F.length(text_bytes)).otherwise(self.k)
        anchor = F.when(start > 0, F.hash(F.substring(text_bytes, start, width))).alias(
            "anchor"
        )
        end = (F.col("position") + width).alias("end")
        return df.filter(is_closed | (start == 0) | use_full_text).select(
            *keep_cols, "position", anchor, end
        )

    def _substring_hashes(self, text_bytes: Column, start: Column) -> list[Column]:
        return [
            F.hash(F.substring(text_bytes, start + offset, self.s))
            for offset in range(self.k - self.s + 1)
        ]

    def _has_no_syncmer(self, text_bytes: Column) -> Column:
        """Check whether a text has no closed syncmer. Only texts with fewer than k - s k-mers need to be scanned."""

        def is_closed(start: Column) -> Column:
            hashes = self._substring_hashes(text_bytes, start)
            return F.least(hashes[0], hashes[-1]) == F.least(*hashes)

        n_kmers = F.length(text_bytes) - self.k + 1
        none_closed = ~F.exists(F.sequence(F.lit(1), n_kmers), is_closed)
        return (
            F.when(n_kmers < 1, True)
            .when(n_kmers < self.k - self.s, none_closed)
            .otherwise(False)
        )


def find_anchors(docs_df: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Return the ``doc_id``, zero-based ``position`` and 32-bit ``anchor`` of every closed syncmer in each text.

    A text with no syncmer yields the hash of the full text at position 0. Null and empty texts yield no rows,
    duplicate input rows yield duplicate anchors, and other columns are ignored.
    """
    return (
        syncmers.explode(docs_df, F.col("text"), ["doc_id"])
        .filter("position >= 0")
        .drop("end")
    )


def anchor_sets(
    df: DataFrame,
    key_cols: Sequence[str],
    text_cols: Mapping[str, Column],
    passthrough: Column,
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Return each row's ``key_cols``, ``passthrough`` struct fields and sorted distinct anchors per text column.

    ``key_cols`` must uniquely identify a row. If ``df`` is partitioned by a subset of them, no anchors are shuffled.
    """
    texts_df = df.select(
        *key_cols,
        passthrough.alias("_carry"),
        F.posexplode(F.array(*text_cols.values())).alias("_side", "_text"),
    )
    anchors_df = syncmers.explode(
        texts_df, F.col("_text"), [*key_cols, "_carry", "_side"]
    )
    projected_df = anchors_df.select(
        *key_cols,
        "_side",
        "anchor",
        F.when(F.col("position") < 0, F.col("_carry")).alias("_carry"),
    )
    anchor_lists = [
        F.collect_list(F.when(F.col("_side") == side, F.col("anchor")))
        for side in range(len(text_cols))
    ]
    anchor_set_aggs = [
        F.sort_array(F.array_distinct(anchors)).alias(name)
        for name, anchors in zip(text_cols, anchor_lists)
    ]
    grouped_df = projected_df.groupBy(*key_cols).agg(
        F.first("_carry", ignorenulls=True).alias("_carry"), *anchor_set_aggs
    )
    return grouped_df.select(*key_cols, "_carry.*", *text_cols)


def fingerprint_documents(
    docs_df: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Return the ``doc_id`` and ``fingerprint`` of every row. Null and empty texts get an empty fingerprint.

    IDs may be null or duplicated, and other columns are ignored.
    """
    deduplicated_df = (
        docs_df.groupBy("doc_id", "text")
        .count()
        .select("*", F.xxhash64("text").alias("key"))
    )
    partitioned_df = deduplicated_df.repartition("doc_id", "key")
    anchor_sets_df = anchor_sets(
        partitioned_df,
        ["doc_id", "key"],
        {"anchors": F.col("text")},
        F.struct("count"),
        syncmers,
    )
    repeated_fingerprint = F.explode(
        F.array_repeat(as_fingerprint(F.col("anchors")), F.col("count").cast("int"))
    )
    return anchor_sets_df.select("doc_id", repeated_fingerprint.alias("fingerprint"))


def as_fingerprint(anchors: Column) -> Column:
    """Serialize an anchor set to a string with eight hex digits per anchor."""
    hex_anchors = F.transform(
        anchors,
        lambda anchor: F.lpad(F.hex(anchor.bitwiseAND(0xFFFFFFFF)), _HEX_DIGITS, "0"),
    )
    return F.array_join(hex_anchors, "")


def parse_fingerprint(fingerprint: Column) -> Column:
    """Split a fingerprint into hex anchors that ``jaccard_similarity`` can compare with other parsed fingerprints."""
    return F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two anchor sets, from 0 to 1. Two empty sets have a similarity of 1."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(left) + F.size(right) - intersection_size
        ),
        F.lit(1.0),
    )


def align_pairs(pairs_df: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Align ``text`` with ``other`` for each ``pair_id`` using their shared anchors.

    Each output row has a ``shift`` (the offset from content in ``text`` to its match in ``other``), the number of
    ``anchors`` with that shift, and the ``start`` and ``end`` of their span in ``text``. Anchors that repeat within
    either text are ambiguous and are ignored.
    """
    texts_df = pairs_df.select(
        "pair_id", F.posexplode(F.array("text", "other")).alias("side", "text")
    )
    anchors_df = syncmers.explode(texts_df, F.col("text"), ["pair_id", "side"]).filter(
        "position >= 0"
    )
    left_position, right_position = [
        F.max(F.when(F.col("side") == side, F.col("position"))) for side in (0, 1)
    ]
    match_aggs = [
        left_position.alias("position"),
        (right_position - left_position).alias("shift"),
        F.count("*").alias("seen"),
    ]
    end = F.max(F.when(F.col("side") == 0, F.col("end"))).alias("end")
    matched_df = (
        anchors_df.groupBy("pair_id", "anchor")
        .agg(*match_aggs, end)
        .filter("seen = 2 AND shift IS NOT NULL")
    )
    span_aggs = [F.min("position").alias("start"), F.max("end").alias("end")]
    return matched_df.groupBy("pair_id", "shift").agg(
        F.count("*").alias("anchors"), *span_aggs
    )
