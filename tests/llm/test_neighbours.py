"""Tests comparing permutation-index nearest neighbour search with brute force."""

from math import inf, nan

import numpy as np
import pytest
from pyspark import Broadcast, SparkContext

from martkit.llm import jobs
from martkit.llm.neighbours import (
    Pivots,
    _build_inverted_files,
    _Shard,
    build_index,
    load_index,
    save_index,
    search,
)
from tests.comparing import assert_rows, rows_of, table
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(found, vectors: np.ndarray, query_ids: range, k: int = 5) -> float:
    """Validate ranks and scores, then return recall@k against the exact neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = rows_of(found), 0
    assert [row[:2] for row in rows] == [
        (query_id, n + 1) for query_id in query_ids for n in range(k)
    ]
    for n, query_id in enumerate(query_ids):
        _, _, ids, scores = map(list, zip(*rows[n * k : (n + 1) * k]))
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -inf
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(similarities[ids], abs=1e-14)
        )
        hits += len(set(ids) & set(np.argsort(-similarities)[:k]))
    return hits / len(rows)


@pytest.mark.parametrize("data", ["sample_dir", "larger_dir"])
def test_job_recall_is_at_least_90_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = rows_of(
        jobs.read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in rows])
    neighbours_df = jobs.find_nearest_neighbours(spark, data_dir)
    assert compute_recall(neighbours_df, vectors, range(0, len(rows), 50)) >= 0.9


def test_low_rank_vectors_need_little_reranking_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6_000, 6)) @ rng.normal(size=(6, 24))
    vectors_df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df, shard_rows=2_000, prefix_length=45)
    assert index.shards.count() == 3 and index.rerank_share < 0.02
    neighbours_df = search(
        index, vectors_df.filter("vec_id % 50 = 0"), block_bytes=15_000
    )
    assert compute_recall(neighbours_df, vectors, range(0, 6_000, 50)) >= 0.97

    short_prefix_index = build_index(vectors_df, shard_rows=2_000, prefix_length=8)
    assert (
        short_prefix_index.pivots.prefix_length == 8
        and short_prefix_index.rerank_share < 0.05
    )
    neighbours_df = search(short_prefix_index, vectors_df.filter("vec_id % 50 = 0"))
    assert compute_recall(neighbours_df, vectors, range(0, 6_000, 50)) >= 0.97


@pytest.mark.parametrize("indexed", [900, 0])
def test_reloaded_index_returns_same_results(spark, location, indexed):
    vectors_df = table(
        spark,
        SCHEMA,
        enumerate(np.random.default_rng(4).normal(size=(900, 8)).tolist()),
    )
    index = build_index(
        vectors_df.filter(vectors_df["vec_id"] < indexed), shard_rows=300
    )
    save_index(index, location)
    loaded_index = load_index(spark, location)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert np.array_equal(loaded_index.pivots.vectors, index.pivots.vectors)
    assert rows_of(search(loaded_index, queries_df)) == rows_of(
        search(index, queries_df)
    )


def test_query_block_is_destroyed_before_next_broadcast(spark, monkeypatch):
    calls = []

    def spy_on(cls, name):
        method = getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda *args: calls.append(name) or method(*args)
        )

    vectors_df = table(spark, SCHEMA, [(n, [1.0, float(n)]) for n in range(8)])
    index = build_index(vectors_df, prefix_length=1)
    spy_on(SparkContext, "broadcast")
    spy_on(Broadcast, "destroy")
    neighbours_df = search(index, vectors_df, k=1, block_bytes=80)
    assert calls == ["broadcast", "destroy"] * 2
    assert rows_of(neighbours_df, "query_id") == [(n,) for n in range(8)]


def test_inverted_file_footrule_distance_matches_brute_force():
    vectors = np.random.default_rng(1).normal(size=(40, 5))
    pivots = Pivots(vectors[:12], prefix_length=4)
    pivot_ranks = np.argsort(np.argsort(-vectors @ pivots.vectors.T)).clip(max=4)
    shard = _Shard(vectors, np.arange(40), *_build_inverted_files(vectors, pivots))
    distances = shard.footrule(pivots.prefixes(vectors)[7])
    assert (
        distances.tolist() == np.abs(pivot_ranks - pivot_ranks[7]).sum(axis=1).tolist()
    )


@pytest.mark.parametrize("spread", [1e-5, 1e-3, 1.0])
def test_single_precision_prefilter_retains_exact_top_k(spread):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=96) + spread * rng.normal(size=(2_000, 96))
    shard = _Shard(
        vectors,
        np.arange(2_000),
        *_build_inverted_files(vectors, Pivots(vectors[:4], 2)),
    )
    for query in vectors[:50]:
        candidates = shard.contenders(shard.ids, query, 5)
        assert set(np.argsort(-vectors @ query / shard.norms)[:5]) <= set(candidates)
        assert spread < 1 or len(candidates) < 10


def test_ties_are_broken_by_smallest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    neighbours_df = search(
        build_index(vectors_df, shard_rows=300), vectors_df.filter("vec_id = 6")
    )
    assert rows_of(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
        (5, 15),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, None]]
    invalid_vectors += [[nan, 1.0], [inf, 1.0], [1.0, -inf]]
    valid_rows = [(0, [1.0, 0.0])] * 2 + [
        (1, [3e200, 4e200]),
        (2, [-1e-200]),
        (2, [5.0, 5.0]),
    ]
    vectors_df = table(
        spark,
        SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
    )
    vectors_df = with_conflicting_columns(vectors_df)
    neighbours_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2)"),
    )
    assert_rows(neighbours_df, [(0, 1, 1, 0.6), (0, 2, 2, -1.0)])


def test_empty_index_empty_queries_or_self_match_return_no_neighbours(spark):
    empty_df = table(spark, SCHEMA, [])
    single_row_df = table(spark, SCHEMA, [(0, [1.0, 2.0])])
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search(build_index(vectors_df), queries_df).isEmpty()
