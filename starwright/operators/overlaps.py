"""Exact set similarity joins that avoid generating every pair of sets with an item in common.

Uses prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006). Items
are ordered by ascending frequency. A set that requires an overlap of ``n`` can exclude its ``n - 1``
most frequent items (the suffix) and still find every match by joining on the rest (the prefix), so
very frequent items generate few candidate pairs. Suffixes are then checked only for the candidates
that can still reach the required overlap.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.joins import lookup_join
from starwright.session import materialize

TILE_SIZE = 1000
"""Target number of sets per tile. Sets that share an item are split into tiles, joined pairwise to limit skew."""

_LEVELS_PER_FREQUENCY = 64


def find_pairs_by_overlap(
    set_items: DataFrame, min_overlap: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs of sets sharing at least ``min_overlap`` items. See ``find_overlapping_pairs`` for the columns."""
    if min_overlap < 1:
        raise ValueError("at_least must be 1 or more")
    required_overlap = F.lit(min_overlap)
    return find_overlapping_pairs(
        set_items,
        lambda size: required_overlap,
        lambda size_a, size_b: required_overlap,
        tile_size,
    )


def find_similar_pairs(
    set_items: DataFrame, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs of sets with a Jaccard ``similarity`` of at least ``threshold``, compared in integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(str(threshold))
    pairs = find_overlapping_pairs(
        set_items,
        lambda size: _ceil_fraction(size, ratio),
        lambda size_a, size_b: _ceil_fraction(size_a + size_b, ratio / (1 + ratio)),
        tile_size,
    )
    return pairs.withColumn(
        "similarity",
        F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")),
    )


def find_overlapping_pairs(
    set_items: DataFrame,
    min_overlap_for_set: Callable[[Column], Column],
    min_overlap_for_pair: Callable[[Column, Column], Column],
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return pairs ``set_a`` < ``set_b`` with ``size_a``, ``size_b`` and the exact number of ``shared`` items.

    ``set_items`` must contain distinct (set, item) rows, in that column order, and is read more than once.
    ``min_overlap_for_pair`` returns the overlap required for two sets of the given sizes, and
    ``min_overlap_for_set`` returns its lower bound for a single set of the given size.
    """
    with_levels = _add_frequency_levels(set_items.toDF("set", "item"))
    with_cutoffs = materialize(
        lookup_join(
            with_levels,
            _compute_prefix_cutoffs(with_levels, min_overlap_for_set),
            "set",
            "inner",
        )
    )
    in_prefix = F.col("level") <= F.col("cutoff")

    required_overlap = min_overlap_for_pair(F.col("size_a"), F.col("size_b"))
    # The prefix join counts shared items up to the lower cutoff. Any others are in that set's suffix.
    a_has_lower_cutoff = F.col("cutoff_a") <= F.col("cutoff_b")
    suffix_size = F.when(a_has_lower_cutoff, F.col("tail_a")).otherwise(F.col("tail_b"))
    pair_columns = ["set_a", "set_b", "size_a", "size_b"]
    candidates = (
        _generate_candidate_pairs(with_cutoffs.filter(in_prefix), tile_size)
        .filter(F.least("size_a", "size_b") >= required_overlap)
        .withColumns(
            {
                "uncounted": suffix_size,
                "set": F.when(a_has_lower_cutoff, F.col("set_a")).otherwise(
                    F.col("set_b")
                ),
            }
        )
        .groupBy(*pair_columns, "set", "uncounted")
        .agg(F.count("*").alias("counted"))
        .filter(F.col("counted") + F.col("uncounted") >= required_overlap)
    )

    other_set = F.when(F.col("set") == F.col("set_a"), F.col("set_b")).otherwise(
        F.col("set_a")
    )
    suffix_items = lookup_join(
        candidates, with_cutoffs.filter(~in_prefix).select("set", "item"), "set"
    ).withColumn("set", other_set)
    with_matches = lookup_join(
        suffix_items,
        with_cutoffs.select("set", "item", F.lit(True).alias("held")),
        ["set", "item"],
    )
    overlaps = with_matches.groupBy(*pair_columns).agg(
        (F.max("counted") + F.count("held")).alias("shared")
    )
    return overlaps.filter(F.col("shared") >= required_overlap)


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    """Return the ceiling of ``size`` times ``ratio``."""
    scaled = size.cast("decimal(19,0)") * ratio.numerator + (ratio.denominator - 1)
    return F.call_function("div", scaled, F.lit(ratio.denominator))


def _add_frequency_levels(set_items: DataFrame) -> DataFrame:
    """Add a ``level`` column that orders items by ascending frequency.

    Items with the same frequency are hashed into a fixed number of levels. Even a very large set
    then spans few levels and can be split at a level boundary without sorting its items.
    """
    frequencies = set_items.groupBy("item").agg(F.count("*").alias("frequency"))
    level = F.col("frequency") * _LEVELS_PER_FREQUENCY + F.pmod(
        F.xxhash64("item"), _LEVELS_PER_FREQUENCY
    )
    return lookup_join(
        set_items, frequencies.select("item", level.alias("level")), "item", "inner"
    )


def _compute_prefix_cutoffs(
    with_levels: DataFrame, min_overlap_for_set: Callable[[Column], Column]
) -> DataFrame:
    """Return ``size``, last prefix level (``cutoff``) and suffix size (``tail``) for each set large enough to match."""
    level_counts = with_levels.groupBy("set", F.col("level").alias("cutoff")).agg(
        F.count("*").alias("items")
    )
    level_window = Window.partitionBy("set").orderBy("cutoff")
    size = F.sum("items").over(
        level_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cutoffs = level_counts.withColumns(
        {"size": size, "tail": size - F.sum("items").over(level_window)}
    )
    required_overlap = min_overlap_for_set(F.col("size"))
    return cutoffs.filter(
        (F.col("tail") < required_overlap)
        & (F.col("tail") + F.col("items") >= required_overlap)
    ).drop("items")


def _generate_candidate_pairs(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per pair of sets and shared prefix item, with ``set_a`` < ``set_b``."""
    item_counts = (
        prefixes.groupBy("item")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    tiled = lookup_join(
        prefixes,
        item_counts.select("item", F.ceil(F.col("crowd") / tile_size).alias("tiles")),
        "item",
        "inner",
    )
    assigned_tile = F.pmod(F.xxhash64("set"), F.col("tiles"))
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        set_columns = [
            F.col(name).alias(f"{name}_{side}")
            for name in ("set", "size", "cutoff", "tail")
        ]
        return tiled.select(
            "item",
            assigned_tile.alias(f"tile_{side}"),
            all_tiles.alias(f"tile_{other_side}"),
            *set_columns,
        )

    # The join output is much larger than its input, so fix the partition count to stop AQE coalescing by input size.
    join_keys = ["item", "tile_a", "tile_b"]
    left = build_join_side("a", "b").repartition(
        int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions")), *join_keys
    )
    return left.join(build_join_side("b", "a"), join_keys).filter(
        F.col("set_a") < F.col("set_b")
    )
