"""Partition documents into shards of roughly equal byte size, clustered by their metadata.

The shards are the leaves of a k-d tree. All nodes of one level are split together, each at the
exact weighted median of its widest dimension. Medians are found by iteratively refining histograms
over a materialized table of coordinates, so texts are read once and finding a split needs no sort.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from martkit.functions import ColumnOrName, as_column
from martkit.llm.columns import utf8_bytes
from martkit.llm.lookups import join_skewed_groups
from martkit.llm.prefix_sums import with_offsets
from martkit.session import materialize

# Everything collected or broadcast here has at most _MIN_BINS rows per node, or _BINS_PER_PASS.
MAX_SHARDS = 1 << 19
_BINS_PER_PASS = 1 << 15
_MIN_BINS = 16

# A position on an axis has the coordinate in its high bits and a tie-breaking hash in its low bits.
_COORDINATE_BITS = 20
_TIE_BITS = 42


@dataclass
class _MedianSearch:
    """Search state for one node's median, which lies between the positions `low` and `high`.

    A node is identified by its first `shard`. Positions at or above `low` go to the child `right`,
    and the left child needs `missing` more bytes to reach its target size.
    """

    shard: int
    right: int
    axis: int
    low: int
    high: int
    missing: float


def assign_kd_shards(
    documents: DataFrame,
    dimensions: Sequence[ColumnOrName],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    max_duplicate_share: float = 0.02,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Assign each row to a shard, returning (doc_id, size, text_crc32, shard, slot).

    Specify either `target_bytes` or the number of `shards`. A row's size is its UTF-8 byte length
    plus one for a separator, so null and empty texts have size 1. `slot` is the row's zero-based
    index within its shard, in a deterministic pseudorandom order. Numeric dimensions are min-max
    scaled, with null, NaN and infinity mapped to the minimum; other types are hashed.

    Duplicate texts take the coordinates of the row with the smallest id and stay in one shard. A
    duplicate group is split at a median only if its size exceeds both the largest document and
    `max_duplicate_share` of a shard. Shard sizes deviate from the mean by at most about the larger
    of those two, so a very long text can leave other shards empty. Ties are broken by hash. Null
    ids and duplicate rows each get a slot. Empty input returns an empty result.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("name either target_bytes or shards")
    if not dimensions:
        raise ValueError("a k-d tree needs at least one dimension")
    features = materialize(
        _compute_document_features(documents, dimensions, doc_id, text), "shard-sizes"
    )
    axes = range(len(dimensions))
    total_bytes, max_doc_bytes, lows, highs = features.agg(
        F.sum("size"), F.max("size"), *_bounding_box(axes)
    ).first()
    total_bytes = total_bytes or 0
    if shards is None:
        shards = max(1, math.ceil(total_bytes / target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards are not between 1 and {MAX_SHARDS}")

    points = _colocate_duplicates(
        features, max(max_doc_bytes or 0, max_duplicate_share * total_bytes / shards)
    )
    scaled = array(
        *[
            _scale_coordinate(col("point")[axis], lows[axis], highs[axis])
            for axis in axes
        ]
    )
    points = materialize(
        points.withColumns({"point": scaled, "shard": lit(0)}), "shard-points"
    )
    leaf_counts = {0: shards} if total_bytes else {}
    while searches := _init_median_searches(points, axes, leaf_counts):
        _find_medians(points, searches)
        in_right_child = col("_position") >= col("low")
        shard = when(in_right_child, col("right").cast("int")).otherwise(col("shard"))
        points = (
            _join_median_searches(points, searches, "left")
            .withColumn("shard", shard)
            .select(points.columns)
        )
        for search in searches:
            left_leaves = search.right - search.shard
            leaf_counts[search.shard], leaf_counts[search.right] = (
                left_leaves,
                leaf_counts[search.shard] - left_leaves,
            )

    points = points.withColumn("key", xxhash64("doc_id", "tie")).drop("point")
    assignments = with_offsets(points, "shard", ["key", "doc_id", "tie"], lit(1))
    return assignments.select(
        "doc_id", "size", "text_crc32", "shard", col("offset").alias("slot")
    )


def write_shards(
    documents: DataFrame,
    assignments: DataFrame,
    folder: str,
    *,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> None:
    """Write `documents` to a new `folder`, partitioned by shard and sorted by slot.

    `assignments` is the output of `assign_kd_shards`. Rows are (slot, document), where `document` is
    a struct of all input columns. Rows with the same id and text are written as copies of one of
    them. A large shard is written by several tasks.
    """
    join_keys = [
        as_column(doc_id).alias("doc_id"),
        crc32(utf8_bytes(text)).alias("text_crc32"),
    ]
    rows = documents.select(
        struct(*join_keys).alias("identity"), struct("*").alias("document")
    )
    keyed_assignments = assignments.select(
        struct("doc_id", "text_crc32").alias("identity"), "shard", "slot"
    )
    joined = rows.dropDuplicates(["identity"]).join(keyed_assignments, "identity")
    ordered = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.select("shard", "slot", "document").write.partitionBy("shard").parquet(
        folder
    )


def _compute_document_features(
    documents: DataFrame,
    dimensions: Sequence[ColumnOrName],
    doc_id: ColumnOrName,
    text: ColumnOrName,
) -> DataFrame:
    coordinates = []
    for dimension, field in zip(dimensions, documents.select(*dimensions).schema):
        is_numeric = isinstance(field.dataType, NumericType)
        value = (as_column(dimension) if is_numeric else xxhash64(dimension)).cast(
            "double"
        )
        coordinates.append(when(F.abs(value) < math.inf, value))
    return documents.select(
        as_column(doc_id).alias("doc_id"),
        (length(utf8_bytes(text)).cast("bigint") + 1).alias("size"),
        crc32(utf8_bytes(text)).alias("text_crc32"),
        xxhash64(utf8_bytes(text)).alias("tie"),
        array(*coordinates).alias("point"),
    )


def _colocate_duplicates(features: DataFrame, max_bytes: float) -> DataFrame:
    """Give duplicates the same position, or adjacent positions if their group exceeds `max_bytes`."""
    groups = features.groupBy("tie").agg(
        F.count("*").alias("copies"),
        F.sum("size").alias("bytes"),
        F.min(struct("doc_id", "point")).alias("first"),
    )
    groups = materialize(groups.where("copies > 1"), "shard-copies")
    salted_tiebreaker = col("tie").bitwiseXOR(
        shiftrightunsigned(xxhash64("doc_id"), _TIE_BITS // 2)
    )
    column_updates = {
        "point": coalesce("first.point", "point"),
        "tie": when(col("bytes") > max_bytes, salted_tiebreaker).otherwise(col("tie")),
    }
    joined = join_skewed_groups(features, groups, "tie", "copies", salt_by="doc_id")
    return joined.withColumns(column_updates).select(features.columns)


def _bounding_box(axes: range) -> list[Column]:
    return [
        array(*[agg_fn(col("point")[axis]) for axis in axes])
        for agg_fn in (F.min, F.max)
    ]


def _scale_coordinate(value: Column, low: float | None, high: float | None) -> Column:
    normalized = (
        lit(0.0) if low == high else (value / 2 - low / 2) / (high / 2 - low / 2)
    )
    return coalesce(normalized * (2**_COORDINATE_BITS - 1), lit(0.0)).cast("bigint")


def _init_median_searches(
    points: DataFrame, axes: range, leaf_counts: dict[int, int]
) -> list[_MedianSearch]:
    """Create a median search for every non-empty node that still needs to be split."""
    if all(count == 1 for count in leaf_counts.values()):
        return []
    searches = []
    for shard, weight, lows, highs in (
        points.groupBy("shard").agg(F.sum("size"), *_bounding_box(axes)).collect()
    ):
        if left_leaves := leaf_counts[shard] // 2:
            axis = int(np.argmax(np.subtract(highs, lows)))
            low = lows[axis] << _TIE_BITS
            high = ((highs[axis] + 1) << _TIE_BITS) - 1
            searches.append(
                _MedianSearch(
                    shard,
                    shard + left_leaves,
                    axis,
                    low,
                    high,
                    weight * left_leaves / leaf_counts[shard],
                )
            )
    return searches


def _join_median_searches(
    points: DataFrame, searches: Sequence[_MedianSearch], how: str
) -> DataFrame:
    """Join each point to its node's search state and add its `_position` on the split axis."""
    search_states = points.sparkSession.createDataFrame(
        pa.Table.from_pylist([*map(asdict, searches)])
    )
    coordinate = get("point", col("axis").cast("int"))
    position = shiftleft(coordinate, _TIE_BITS) + shiftrightunsigned(
        "tie", 64 - _TIE_BITS
    )
    return points.join(broadcast(search_states), "shard", how).withColumn(
        "_position", position
    )


def _find_medians(points: DataFrame, searches: Sequence[_MedianSearch]) -> None:
    """Refine `searches` in place, one scan per iteration, until each converges to a single position."""
    position = col("_position")
    low = col("low")
    high = col("high")
    active_searches = {search.shard: search for search in searches}
    while active_searches:
        num_bins = max(_MIN_BINS, _BINS_PER_PASS // len(active_searches))
        bin_width = call_function("div", high - low, lit(num_bins)) + 1
        histograms = (
            _join_median_searches(points, list(active_searches.values()), "inner")
            .where(position.between(low, high))
            .groupBy(
                "shard", call_function("div", position - low, bin_width).alias("bin")
            )
            .agg(
                F.sum("size").alias("bytes"),
                F.min(position).alias("low"),
                F.max(position).alias("high"),
            )
        )
        for shard, histogram in (
            histograms.toArrow().sort_by("bin").to_pandas().groupby("shard")
        ):
            if _narrow_search(active_searches[shard], histogram):
                del active_searches[shard]


def _narrow_search(cut: _MedianSearch, histogram: pd.DataFrame) -> bool:
    """Narrow `cut` to the bin containing its median and return whether the search has converged."""
    cumulative_bytes = histogram["bytes"].cumsum().to_numpy()
    median_bin = int(np.searchsorted(cumulative_bytes, cut.missing))
    bin_bytes, cut.low, cut.high = map(
        int, histogram[["bytes", "low", "high"]].iloc[median_bin]
    )
    cut.missing -= int(cumulative_bytes[median_bin]) - bin_bytes
    if cut.low < cut.high:
        return False
    if cut.missing >= bin_bytes / 2:
        cut.low += 1
    return True
