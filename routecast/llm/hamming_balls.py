"""Connect 64-bit fingerprints within a small Hamming distance, using a meet-in-the-middle search.

Two fingerprints within a radius share a bit-flip variant that is within half the radius of each. Every fingerprint
emits all such variants, the variants are shuffled, and fingerprints that collide on one are verified and connected.

A half-radius of 2 already yields 2,081 variants. Variants are therefore bucketed by bit prefix, and all variants of a
fingerprint that share a prefix are shuffled as one row (a ``stem``) and enumerated after the shuffle. A bucket with
too many variants is split on a longer prefix, up to all 64 bits, where it holds at most one variant's neighbours.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from routecast.llm.words import mark_run_starts, mix64
from routecast.operators.frames import union_all
from routecast.operators.joins import join_lookup_table
from routecast.operators.skew import get_shuffle_partitions
from routecast.workspace import materialize_to_parquet

# Maximum number of variants a task holds in memory at once.
MAX_BUCKET_VARIANTS = 2_000_000

_BITS, _BITS_PER_STEP = 64, 12
_BUCKET_HEADROOM = 3
_FILTER_BITS = 20


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket_variants: int = MAX_BUCKET_VARIANTS
) -> DataFrame:
    """Return ``left``, ``right`` edges with the same components as all ``fingerprint`` pairs within ``radius``.

    Within a bucket, each fingerprint is connected to the smallest one reachable through verified pairs, so a dense
    cluster never produces all of its pairwise edges.
    """
    if not 0 <= radius <= 6:
        raise ValueError(f"the radius must be from 0 to 6 bits, not {radius}")
    max_flips = (radius + 1) // 2
    distinct_fingerprints = materialize_to_parquet(
        fingerprints.select("fingerprint").distinct(), "distinct_fingerprints"
    )
    buckets = _assign_buckets(
        distinct_fingerprints,
        max_flips,
        max(max_bucket_variants, _ball_size(_BITS, max_flips)),
    )

    def find_edges(bucket_rows: pa.Table) -> pa.Table:
        return _find_bucket_edges(bucket_rows, max_flips, radius)

    return buckets.groupBy("depth", "bucket").applyInArrow(
        find_edges, "left long, right long"
    )


def _assign_buckets(
    distinct_fingerprints: DataFrame, max_flips: int, max_variants: int
) -> DataFrame:
    """Return one row per fingerprint and ``bucket`` of its variants, where a bucket is a ``depth``-bit prefix."""
    target_buckets = (
        _BUCKET_HEADROOM
        * distinct_fingerprints.count()
        * _ball_size(_BITS, max_flips)
        / max_variants
    )
    # Repartition across all tasks: the input is small, but each fingerprint explodes into dozens of prefix rows.
    repartitioned = distinct_fingerprints.repartition(
        get_shuffle_partitions(distinct_fingerprints), "fingerprint"
    )
    prefixes, depth = repartitioned.withColumn("stem", col("fingerprint")), 0
    next_depth = min(max(int(target_buckets).bit_length(), 1), _BITS)
    assigned_dfs = []
    while True:
        prefixes, depth = (
            _expand_prefixes(prefixes, depth, next_depth, max_flips),
            next_depth,
        )
        prefixes = prefixes.withColumns(
            {"depth": lit(depth), "bucket": shiftrightunsigned("stem", _BITS - depth)}
        )
        variant_count = lit(
            [
                _ball_size(_BITS - depth, max_flips - used_flips)
                for used_flips in range(max_flips + 1)
            ]
        )[_count_flipped_bits()]
        bucket_sizes = prefixes.groupBy("bucket").agg(
            F.sum(variant_count).alias("load")
        )
        oversized_buckets = materialize_to_parquet(
            bucket_sizes.filter(col("load") > max_variants), "crowded_buckets"
        )
        if oversized_buckets.isEmpty():
            return union_all([*assigned_dfs, prefixes]).select(
                "depth", "bucket", "fingerprint"
            )

        joined = join_lookup_table(
            prefixes, oversized_buckets, ["bucket"], row_id=["fingerprint"]
        )
        assigned_dfs.append(joined.filter("load IS NULL"))
        prefixes = materialize_to_parquet(
            joined.filter("load IS NOT NULL").select("fingerprint", "stem"),
            "crowded_stems",
        )
        next_depth = min(depth + _BITS_PER_STEP, _BITS)


def _expand_prefixes(
    prefixes: DataFrame, depth: int, next_depth: int, max_flips: int
) -> DataFrame:
    """Extend each prefix from ``depth`` to ``next_depth`` bits, with every combination of its remaining bit flips."""
    for start in range(depth, next_depth, _BITS_PER_STEP):
        end = min(start + _BITS_PER_STEP, next_depth)
        masks = array(
            *(
                lit(
                    _build_ball_masks(end - start, max_flips - used_flips).astype(
                        np.int64
                    )
                )
                for used_flips in range(max_flips + 1)
            )
        )
        exploded = prefixes.withColumn("mask", explode(masks[_count_flipped_bits()]))
        flipped = col("stem").bitwiseXOR(shiftleft("mask", _BITS - end))
        prefixes = exploded.select("fingerprint", flipped.alias("stem"))
    return prefixes


def _count_flipped_bits() -> Column:
    return bit_count(col("fingerprint").bitwiseXOR(col("stem")))


def _ball_size(num_bits: int, max_flips: int) -> int:
    return sum(math.comb(num_bits, flips) for flips in range(max_flips + 1))


def _build_ball_masks(num_bits: int, max_flips: int) -> np.ndarray:
    """Return all masks over the lowest ``num_bits`` bits with at most ``max_flips`` bits set."""
    single_bit_masks = [1 << bit for bit in range(num_bits)]
    return np.array(
        [
            sum(set_bits)
            for flips in range(max_flips + 1)
            for set_bits in combinations(single_bit_masks, flips)
        ],
        np.uint64,
    )


def _find_bucket_edges(bucket_rows: pa.Table, max_flips: int, radius: int) -> pa.Table:
    fingerprints = np.sort(bucket_rows["fingerprint"].to_numpy())
    unsigned = fingerprints.view(np.uint64)
    variants, source_indices = _find_collision_candidates(
        *_enumerate_variants(
            unsigned,
            bucket_rows["bucket"][0].as_py(),
            bucket_rows["depth"][0].as_py(),
            max_flips,
        )
    )

    # If any pair relies on a variant to match, the source fingerprint nearest to it is within the radius of all others.
    order = np.lexsort(
        (
            source_indices,
            np.bitwise_count(variants ^ unsigned[source_indices]),
            variants,
        )
    )
    source_indices = source_indices[order]
    is_run_start = mark_run_starts(variants[order])
    nearest_indices = source_indices[is_run_start][np.cumsum(is_run_start) - 1]
    left, right = np.divmod(
        np.unique(nearest_indices * len(unsigned) + source_indices), len(unsigned)
    )
    is_within_radius = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= radius

    roots = _find_local_roots(
        len(unsigned), left[is_within_radius], right[is_within_radius]
    )
    is_non_root = roots != np.arange(len(unsigned))
    return pa.table(
        {"left": fingerprints[is_non_root], "right": fingerprints[roots[is_non_root]]}
    )


def _enumerate_variants(
    fingerprints: np.ndarray, bucket: int, depth: int, max_flips: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all variants in a bucket, each with the index of its source fingerprint."""
    suffix_bits = _BITS - depth
    base_variants = fingerprints & np.uint64((1 << suffix_bits) - 1) | np.uint64(
        (bucket << suffix_bits) % (1 << _BITS)
    )
    used_flips = np.bitwise_count(base_variants ^ fingerprints)
    variants, source_indices = [], []
    for flips in range(max_flips + 1):
        row_indices = np.flatnonzero(used_flips == flips)
        masks = _build_ball_masks(suffix_bits, max_flips - flips)
        variants.append((base_variants[row_indices, None] ^ masks).ravel())
        source_indices.append(np.repeat(row_indices, len(masks)))
    return np.concatenate(variants), np.concatenate(source_indices)


def _find_collision_candidates(
    variants: np.ndarray, source_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep colliding variants, plus a few false positives. Sorting values alone is much faster than sorting pairs."""

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (mix64(values) >> np.uint64(_BITS - _FILTER_BITS)).view(np.int64)

    sorted_variants = np.sort(variants)
    may_collide = np.zeros(1 << _FILTER_BITS, bool)
    may_collide[hash_to_slots(sorted_variants[~mark_run_starts(sorted_variants)])] = (
        True
    )
    is_candidate = may_collide[hash_to_slots(variants)]
    return variants[is_candidate], source_indices[is_candidate]


def _find_local_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, using union-find."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
