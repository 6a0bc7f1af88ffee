"""Link 64-bit fingerprints within a Hamming distance using multi-index hashing.

Follows Norouzi, Punjani and Fleet (2012). Each fingerprint is split into segments such that the sum
of (radius + 1) exceeds the maximum distance, so any matching pair is within the radius in at least
one segment. Candidates are looked up by enumerating each segment's Hamming ball, then verified
against the full 64-bit distance.

Each segment's index is partitioned into blocks by prefix. A join enumerates the ball over the
prefix bits, and the task for each block pair enumerates the remaining bits. Tasks return a spanning
forest, so the edge count stays linear in the fingerprint count even for clusters of thousands.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    get,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from martkit.llm.buffers import expand_counts, sizes_to_offsets, split_ranges_by_size
from martkit.llm.workers import Batches, map_batches
from martkit.session import materialize, get_shuffle_partitions

_MIN_PREFIX_BITS = 4
_CANDIDATE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Segment:
    """A fingerprint bit range of width `bits` at offset `shift`, with its search `radius`."""

    shift: int
    bits: int
    radius: int


def plan_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segmentation that minimizes expected probes and candidates for this table size."""

    def build_segments(num_segments: int) -> list[Segment]:
        shifts = [64 * i // num_segments for i in range(num_segments + 1)]
        return [
            Segment(shifts[i], shifts[i + 1] - shifts[i], radius)
            for i in range(num_segments)
            if (radius := (max_distance + 1 + i) // num_segments - 1) >= 0
        ]

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            math.comb(segment.bits, flips) * (1 + num_fingerprints / 2**segment.bits)
            for segment in segments
            for flips in range(segment.radius + 1)
        )

    return min(
        map(build_segments, range(2, max(2, max_distance // 2 + 1) + 1)),
        key=estimate_cost,
    )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, block_rows: int = 1 << 17
) -> DataFrame:
    """Return (node, neighbour) edges spanning the components of pairs within `max_distance` bits.

    `fingerprints` must be materialized and unique on `fingerprint`. Prefixes with more than
    `block_rows` rows are tiled into blocks of about that size to bound per-task memory.
    """
    num_fingerprints = fingerprints.count()
    segments = plan_segments(num_fingerprints, max_distance)
    prefix_bits = max(
        _MIN_PREFIX_BITS, (2 * num_fingerprints // block_rows).bit_length()
    )
    prefix_bits = min(prefix_bits, *[segment.bits for segment in segments])

    def link_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for segment_id, prefix_distance, probes, table in zip(*batch.columns):
                segment = segments[segment_id.as_py()]
                radius = segment.radius - prefix_distance.as_py()
                suffix = Segment(segment.shift, segment.bits - prefix_bits, radius)
                blocks = (
                    block.values.to_numpy().view(np.uint64) for block in (probes, table)
                )
                edges = _spanning_forest(*blocks, suffix, max_distance)
                yield pa.record_batch(
                    [end.view(np.int64) for end in edges], ["node", "neighbour"]
                )

    pairs = _block_pairs(fingerprints, segments, prefix_bits, block_rows)
    return map_batches(pairs, link_blocks, "node bigint, neighbour bigint")


def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return all masks of width `bits` with at most `radius` bits set."""
    bit_masks = [1 << bit for bit in range(bits)]
    return [
        sum(subset)
        for flips in range(radius + 1)
        for subset in combinations(bit_masks, flips)
    ]


def _block_pairs(
    fingerprints: DataFrame,
    segments: Sequence[Segment],
    prefix_bits: int,
    block_rows: int,
) -> DataFrame:
    """Return (segment, flipped, probes, table) for block pairs with prefixes within the radius."""

    def bucket_key(segment_id: int, segment: Segment) -> Column:
        shifted = shiftrightunsigned(
            "fingerprint", segment.shift + segment.bits - prefix_bits
        )
        prefix = shifted.bitwiseAND(2**prefix_bits - 1)
        return struct(lit(segment_id).alias("segment"), prefix.alias("prefix"))

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    bucket_keys = array(*[bucket_key(*item) for item in enumerate(segments)])
    keyed = fingerprints.select("fingerprint", inline(bucket_keys))
    sizes = keyed.groupBy("segment", "prefix").agg(
        ceil(count("*") / block_rows).alias("tiles")
    )
    sizes = materialize(sizes, "hamming-cells")
    tile = pmod(xxhash64("fingerprint"), coalesce("tiles", lit(1)))
    blocks = (
        keyed.join(sizes.filter("tiles > 1"), ["segment", "prefix"], "left")
        .groupBy("segment", "prefix", tile.alias("tile"))
        .agg(collect_list("fingerprint").alias("block"))
    )

    masks = array(
        *[lit(_hamming_ball_masks(prefix_bits, segment.radius)) for segment in segments]
    )
    pairs = (
        sizes.withColumn("mask", explode(get(masks, "segment")))
        .withColumn("other", col("prefix").bitwiseXOR(col("mask")))
        .join(sizes.toDF("segment", "other", "other_tiles"), ["segment", "other"])
        .withColumn("tile", explode_tiles("tiles"))
        .withColumn("other_tile", explode_tiles("other_tiles"))
        .filter("prefix < other OR prefix = other AND tile <= other_tile")
    )
    roles = expr("stack(2, 'probes', prefix, tile, 'table', other, other_tile)")
    block_refs = pairs.select(
        struct("segment", "prefix", "tile", "mask", "other_tile").alias("pair"),
        "segment",
        roles.alias("role", "prefix", "tile"),
    )
    block_aggs = [
        first(when(col("role") == role, col("block")), ignorenulls=True).alias(role)
        for role in ("probes", "table")
    ]
    return (
        block_refs.join(blocks, ["segment", "prefix", "tile"])
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), "pair")
        .groupBy("pair")
        .agg(*block_aggs)
        .select(
            "pair.segment", bit_count("pair.mask").alias("flipped"), "probes", "table"
        )
    )


def _spanning_forest(
    probes: np.ndarray, table: np.ndarray, segment: Segment, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root fingerprints of two blocks and the minimum of each one's component."""
    nodes = np.union1d(probes, table)
    roots = np.arange(len(nodes))

    def build_index(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = block >> np.uint64(segment.shift) & np.uint64(2**segment.bits - 1)
        order = np.argsort(keys)
        return keys[order], np.searchsorted(nodes, block[order])

    (probe_keys, probe_nodes), (table_keys, table_nodes) = build_index(
        probes
    ), build_index(table)
    for mask in _hamming_ball_masks(segment.bits, segment.radius):
        lookup_keys = probe_keys ^ np.uint64(mask)
        offsets = np.searchsorted(table_keys, lookup_keys)
        counts = np.searchsorted(table_keys, lookup_keys, "right") - offsets
        for start, end in split_ranges_by_size(
            sizes_to_offsets(counts), _CANDIDATE_BATCH_SIZE
        ):
            probe, match = expand_counts(counts[start:end])
            left = probe_nodes[start + probe]
            right = table_nodes[offsets[start + probe] + match]
            is_match = np.bitwise_count(nodes[left] ^ nodes[right]) <= max_distance
            _union_trees(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the trees of each (left, right) pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
