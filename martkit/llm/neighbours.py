"""Approximate nearest neighbour search by cosine, using a permutation index (Amato and Savino, 2008).

Each vector is represented by an ordered list of its nearest pivots, and each of those pivots'
inverted files holds a posting with the pivot's position in that list. A query reads only the
inverted files of its own pivots, ranks vectors by Spearman's footrule distance between the two
lists, and reranks the closest candidates by exact cosine similarity.

The number of pivots grows with the table, so the fraction a query reads and reranks shrinks. The
index is hash-partitioned into shards of equal size, each with its own inverted files. This spreads
popular pivots and heavily duplicated vectors evenly across shards, avoiding skew.
"""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    count_distinct,
    desc,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from martkit.functions import ColumnOrName, as_column
from martkit.llm.buffers import expand_counts, sizes_to_offsets
from martkit.llm.workers import Batches, map_batches, prepare_workers
from martkit.session import materialize, new_scratch_path
from martkit.sources import filesystem

# Size limit in bytes, applied separately to a shard's vectors, the sample and a block of queries.
BLOCK_BYTES = 1 << 26

_PIVOTS_PER_ROOT = 16
_TUNING_QUERIES = 256
_DISTANCE_BATCH_SIZE = 1 << 21
_MIN_RERANKED_PER_RESULT = 4
# Each shard is one large row. By default, Parquet buffers 100 rows before checking their size.
_FILE_PER_SHARD = {"maxRecordsPerFile": 1}


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivots. A vector is represented by its `prefix_length` nearest pivots."""

    vectors: np.ndarray
    prefix_length: int

    def prefixes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first."""
        prefixes = np.empty((len(vectors), self.prefix_length), np.int32)
        step = math.ceil(_DISTANCE_BATCH_SIZE / max(len(self.vectors), 1))
        for start in range(0, len(vectors), step):
            distances = (
                -vectors[start : start + step, : self.vectors.shape[1]] @ self.vectors.T
            )
            nearest = np.argpartition(distances, self.prefix_length - 1)[
                :, : self.prefix_length
            ]
            order = np.argsort(np.take_along_axis(distances, nearest, 1))
            prefixes[start : start + step] = np.take_along_axis(nearest, order, 1)
        return prefixes


@dataclass(frozen=True)
class PermutationIndex:
    """Materialized index shards, their pivots, and the fraction of each shard to rerank."""

    shards: DataFrame
    pivots: Pivots
    rerank_share: float = 1.0


def build_index(
    embeddings: DataFrame,
    *,
    k: int = 5,
    target_recall: float = 0.98,
    prefix_length: int = 64,
    max_pivots: int = 32_768,
    shard_rows: int = 16_384,
    vec_id: ColumnOrName = "vec_id",
    vector: ColumnOrName = "embedding",
) -> PermutationIndex:
    """Build an index of all valid vectors, tuned to reach `target_recall` on the top `k`.

    The pivots are a sample of at most `max_pivots` distinct vectors. Up to 256 held-out vectors are
    searched by brute force over the whole table to estimate the fraction a search must rerank.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or
    non-finite component. Ids are deduplicated by keeping the vector that sorts first. Shorter
    vectors are zero-padded. Empty input produces an index that returns no results.
    """
    spark = embeddings.sparkSession
    rows = _filter_valid_vectors(embeddings, vec_id, vector)
    max_length = coalesce(F.max(size("vector")), lit(1))
    count, dimension = rows.agg(count_distinct("id"), max_length).first()
    rows_per_block = math.ceil(BLOCK_BYTES / 8 / dimension)
    sample_size = (
        min(max_pivots, _PIVOTS_PER_ROOT * math.isqrt(count)) + _TUNING_QUERIES
    )
    sample = _sample_vectors(rows, count, min(sample_size, rows_per_block))
    tuning_queries = sample[: min(_TUNING_QUERIES, len(sample) // 2)]
    pivot_matrix = _to_scaled_matrix(
        sample["vector"][len(tuning_queries) :].combine_chunks(), dimension
    )
    pivots = Pivots(
        pivot_matrix / _norms(pivot_matrix)[:, None],
        min(prefix_length, len(pivot_matrix)),
    )

    def build_shard(partition: pa.Table) -> pa.Table:
        ids, vectors = (partition[name].combine_chunks() for name in ("id", "vector"))
        columns = [
            ids,
            vectors,
            *_build_inverted_files(_to_scaled_matrix(vectors, dimension), pivots),
        ]
        list_columns = [
            pa.ListArray.from_arrays([0, len(column)], column) for column in columns
        ]
        return pa.table(
            list_columns,
            ["ids", "vectors", "file_bounds", "posted_rows", "posted_positions"],
        )

    schema = f"""
        ids array<bigint>, vectors array<{rows.schema["vector"].dataType.simpleString()}>,
        file_bounds array<bigint>, posted_rows array<int>, posted_positions array<smallint>"""
    prepare_workers(spark)
    partitions = _deduplicate_and_partition(
        rows, math.ceil(count / min(shard_rows, rows_per_block))
    ).groupBy("part")
    shards = partitions.applyInArrow(build_shard, schema)
    stored_shards = _append_to_scratch_table(
        shards, new_scratch_path(spark, "pivot-index"), **_FILE_PER_SHARD
    )

    exhaustive_index = PermutationIndex(stored_shards, pivots)
    with _search_top_k(
        exhaustive_index, spark.createDataFrame(tuning_queries), dimension, k
    ) as ground_truth:
        depths = ground_truth.toArrow()["depth"].to_numpy()
    if not len(depths):
        return exhaustive_index
    rerank_share = np.quantile(depths, target_recall, method="higher")
    return replace(exhaustive_index, rerank_share=float(rerank_share))


def save_index(index: PermutationIndex, path: str) -> None:
    """Save `index` to a new directory. An unsaved index is deleted when the application exits."""
    spark = index.shards.sparkSession
    pivots = index.pivots
    index.shards.write.options(**_FILE_PER_SHARD).parquet(f"{path}/shards")
    vectors = pa.array(list(pivots.vectors), pa.list_(pa.float64()))
    pivot_table = pa.table({"pivot": np.arange(len(vectors)), "vector": vectors})
    spark.createDataFrame(pivot_table).write.parquet(f"{path}/pivots")
    settings = {
        "dimension": pivots.vectors.shape[1],
        "prefix_length": pivots.prefix_length,
        "rerank_share": index.rerank_share,
    }
    filesystem.create_file(
        spark, f"{path}/settings.json", json.dumps(settings).encode()
    )


def load_index(spark: SparkSession, path: str) -> PermutationIndex:
    """Load an index written by `save_index`. Shards are read lazily, at search time."""
    settings = json.loads(filesystem.read_text(spark, f"{path}/settings.json"))
    vector_column = (
        spark.read.parquet(f"{path}/pivots").toArrow().sort_by("pivot")["vector"]
    )
    vectors = (
        vector_column.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, settings["dimension"])
    )
    pivots = Pivots(vectors, settings["prefix_length"])
    shards = spark.read.parquet(f"{path}/shards")
    return PermutationIndex(shards, pivots, settings["rerank_share"])


def search(
    index: PermutationIndex,
    queries: DataFrame,
    *,
    k: int = 5,
    block_bytes: int = BLOCK_BYTES,
    vec_id: ColumnOrName = "vec_id",
    vector: ColumnOrName = "embedding",
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as (query_id, rank, vec_id, score).

    `score` is the cosine similarity in double precision, with ties broken by the smaller id. Queries
    are validated as in `build_index` and never match their own id. They are broadcast in blocks of
    about `block_bytes`; each block takes one scan of the stored index, and only `k` results per
    query and task are shuffled.
    """
    rows = _filter_valid_vectors(queries, vec_id, vector).filter(
        lit(len(index.pivots.vectors) > 0)
    )
    rows = materialize(rows, "queries")
    count, max_length = rows.agg(F.count("*"), F.max(size("vector"))).first()
    dimension = max(max_length or 0, index.pivots.vectors.shape[1])
    num_blocks = math.ceil(
        count * (8 * dimension + 4 * index.pivots.prefix_length) / block_bytes
    )
    results_path = new_scratch_path(queries.sparkSession, "neighbours")
    for block_id in range(max(num_blocks, 1)):
        block = _deduplicate_and_partition(rows, num_blocks).filter(
            col("part") == block_id
        )
        with _search_top_k(index, block, dimension, k) as top_k:
            results = _append_to_scratch_table(
                top_k.select("query_id", "rank", "vec_id", "score"), results_path
            )
    return results


@contextmanager
def _search_top_k(
    index: PermutationIndex, block: DataFrame, dimension: int, k: int
) -> Iterator[DataFrame]:
    """Search every shard and yield the overall top `k` for each query in a size-bounded `block`.

    The broadcast is destroyed when the context exits, so executors hold one block at a time.
    """
    pivots = index.pivots
    rerank_share = index.rerank_share

    def add_prefixes(batches: Batches) -> Batches:
        for batch in batches:
            prefixes = pivots.prefixes(_to_scaled_matrix(batch["vector"], dimension))
            yield batch.append_column(
                "prefix", pa.array(list(prefixes), pa.list_(pa.int32()))
            )

    query_schema = StructType([*block.schema]).add("prefix", ArrayType(IntegerType()))
    query_table = map_batches(block, add_prefixes, query_schema).toArrow()
    matrix = _to_scaled_matrix(query_table["vector"].combine_chunks(), dimension)
    queries = query_table["id"].to_numpy(), matrix, query_table["prefix"].to_numpy()
    broadcast_queries = block.sparkSession.sparkContext.broadcast(queries)

    def search_shards(batches: Batches) -> Batches:
        for batch in batches:
            for ids, vectors, *inverted_files in zip(*batch.columns):
                arrays = [column.values.to_numpy() for column in (ids, *inverted_files)]
                shard = _Shard(_to_scaled_matrix(vectors.values, dimension), *arrays)
                if results := [
                    shard.nearest(*query, k, rerank_share)
                    for query in zip(*broadcast_queries.value)
                ]:
                    columns = [*map(np.concatenate, zip(*results))]
                    yield pa.record_batch(
                        columns, ["query_id", "vec_id", "score", "depth"]
                    )

    schema = "query_id bigint, vec_id bigint, score double, depth double"
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = map_batches(index.shards, search_shards, schema).withColumn("rank", rank)
    try:
        yield ranked.filter(col("rank") <= k)
    finally:
        broadcast_queries.destroy()


@dataclass(frozen=True)
class _Shard:
    """Vectors and their postings. Pivot p's postings span `file_bounds[p]` to `file_bounds[p + 1]`."""

    vectors: np.ndarray
    ids: np.ndarray
    file_bounds: np.ndarray
    posted_rows: np.ndarray
    posted_positions: np.ndarray

    @cached_property
    def norms(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return _norms(self.vectors)

    @cached_property
    def directions(self) -> np.ndarray:
        """The L2-normalized vectors, in single precision."""
        return (self.vectors / self.norms[:, None]).astype(np.float32)

    def contenders(self, rows: np.ndarray, vector: np.ndarray, k: int) -> np.ndarray:
        """Prune `rows` to the possible top `k` for `vector`, using single-precision scores."""
        if len(rows) <= k:
            return rows
        approx_scores = self.directions.take(rows, axis=0) @ (
            vector / _norms(vector)
        ).astype(np.float32)
        # Twice the worst-case rounding error of a dot product of unit vectors, in any summation order.
        error_bound = (len(vector) + 2) * np.finfo(np.float32).eps
        return rows[
            approx_scores >= np.partition(approx_scores, -k)[-k] - 2 * error_bound
        ]

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance from `prefix`.

        A pivot missing from a prefix is ranked just past its end, so disjoint prefixes are at the
        maximum distance. Each shared pivot reduces the distance by twice the difference between
        the prefix length and the larger of its two positions.
        """
        length = len(prefix)
        starts = self.file_bounds[prefix]
        positions, offsets = expand_counts(self.file_bounds[prefix + 1] - starts)
        postings = starts[positions] + offsets
        max_positions = np.maximum(positions, self.posted_positions[postings])
        weighted_overlap = np.bincount(
            self.posted_rows[postings], length - max_positions, len(self.ids)
        )
        return length * (length + 1) - 2 * weighted_overlap

    def nearest(
        self,
        query_id: int,
        vector: np.ndarray,
        prefix: np.ndarray,
        k: int,
        rerank_share: float,
    ) -> list[np.ndarray]:
        """Rerank the closest `rerank_share` of rows by footrule, including ties, and keep the top `k`.

        Returns query ids, vector ids, cosine similarities and depths. A result's depth is the
        fraction of the shard's rows with a smaller footrule distance.
        """
        distances = self.footrule(prefix)
        num_candidates = max(
            math.ceil(rerank_share * len(distances)), _MIN_RERANKED_PER_RESULT * k
        )
        cutoff_rank = min(num_candidates, len(distances) - 1)
        within_cutoff = distances <= np.partition(distances, cutoff_rank)[cutoff_rank]
        candidates = np.flatnonzero(within_cutoff & (self.ids != query_id))
        rows = self.contenders(candidates, vector, k)
        # Avoid matrix multiplication: it may round identical rows differently, so they would not tie.
        dot_products = (self.vectors[rows] * vector).sum(axis=1)
        scores = dot_products / (self.norms[rows] * _norms(vector))
        top_k = np.lexsort((self.ids[rows], -scores))[:k]
        footrule_ranks = np.count_nonzero(
            distances[candidates] < distances[rows[top_k], None], axis=1
        )
        ids = self.ids[rows[top_k]]
        return [
            np.full_like(ids, query_id),
            ids,
            scores[top_k],
            footrule_ranks / len(distances),
        ]


def _build_inverted_files(vectors: np.ndarray, pivots: Pivots) -> list[np.ndarray]:
    pivot_ids = pivots.prefixes(vectors).ravel()
    rows, positions = np.divmod(
        np.argsort(pivot_ids, kind="stable"), pivots.prefix_length
    )
    bounds = sizes_to_offsets(np.bincount(pivot_ids, minlength=len(pivots.vectors)))
    return [bounds, rows.astype(np.int32), positions.astype(np.int16)]


def _filter_valid_vectors(
    embeddings: DataFrame, vec_id: ColumnOrName, vector: ColumnOrName
) -> DataFrame:
    rows = embeddings.select(as_column(vec_id).cast("bigint"), vector).toDF(
        "id", "vector"
    )
    # Searching for NaN returns null if a component is null. NaN itself sorts above infinity, so the
    # range check rejects it.
    has_no_nulls = isnotnull(
        array_contains(col("vector").cast("array<double>"), math.nan)
    )
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    return rows.filter(
        isnotnull("id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _sample_vectors(rows: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Sample up to `sample_size` distinct vectors, selected and ordered by a hash of the id."""
    uniform_hash = shiftrightunsigned(xxhash64("id", lit("sample")), 11) / 2**53
    distinct = (
        rows.filter(uniform_hash * row_count < 2 * sample_size)
        .groupBy("vector")
        .agg(F.min("id").alias("id"))
    )
    return distinct.orderBy(uniform_hash, "vector").limit(sample_size).toArrow()


def _deduplicate_and_partition(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate by id and assign each row a hash partition, `part`, in a single shuffle."""
    num_partitions = max(num_partitions, 1)
    bucketed = rows.withColumn("part", pmod(xxhash64("id"), lit(num_partitions)))
    # Finding pivots is CPU-heavy even for small inputs, so partitions must not be coalesced by size.
    by_id = bucketed.repartition(num_partitions, "part").groupBy("part", "id")
    return by_id.agg(F.min("vector").alias("vector"))


def _append_to_scratch_table(
    rows: DataFrame, scratch_path: str, **options: int
) -> DataFrame:
    """Append `rows` to a scratch table and return the full table. It is deleted on application exit."""
    rows.write.options(**options).mode("append").parquet(scratch_path)
    filesystem.delete_on_exit(rows.sparkSession, scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def _to_scaled_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Build a float64 matrix, scaling each row by a power of two to keep its squares within range."""
    matrix = np.zeros((len(vectors), dimension))
    matrix[expand_counts(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))
