"""Tests for k-d tree sharding."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from martkit.llm import jobs, sharding
from martkit.llm.sharding import assign_kd_shards, write_shards
from tests.comparing import rows_of, table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


def bytes_by_shard(rows) -> Counter:
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_job_balances_sixteen_shards_and_colocates_duplicates(spark, larger_dir):
    assignments = jobs.shard_documents(spark, larger_dir).collect()
    texts = dict(rows_of(jobs.read_corpus_table(spark, larger_dir), "doc_id", "text"))
    assert {row.doc_id: (row.size, row.text_crc32) for row in assignments} == {
        doc_id: (len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    sizes = bytes_by_shard(assignments)
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )


def test_splits_at_weighted_median_of_widest_dimension(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BINS_PER_PASS", 16)
    rng = random.Random(1)
    xs = rng.sample(range(1000), 300)
    ys = rng.sample(range(1000), 300)
    points = [
        (n, f"{n:03}" + "." * rng.randrange(90), xs[n], ys[n]) for n in range(300)
    ]

    def split(partition, first_shard, num_shards):
        if num_shards == 1:
            return {point[0]: first_shard for point in partition}

        def relative_width(axis):
            local_values, global_values = (
                [point[axis] for point in group] for group in (partition, points)
            )
            return (max(local_values) - min(local_values)) / (
                max(global_values) - min(global_values)
            )

        axis = max((2, 3), key=relative_width)
        num_left = num_shards // 2
        partition = sorted(partition, key=lambda point: point[axis])
        weights = [len(point[1]) + 1 for point in partition]
        target_weight = sum(weights) * num_left / num_shards
        split_index = min(
            reversed(range(len(partition) + 1)),
            key=lambda n: abs(sum(weights[:n]) - target_weight),
        )
        return split(partition[:split_index], first_shard, num_left) | split(
            partition[split_index:], first_shard + num_left, num_shards - num_left
        )

    docs_df = table(spark, "doc_id long, text string, x int, y int", points)
    total_bytes = sum(len(point[1]) + 1 for point in points)
    assignments_df = assign_kd_shards(
        docs_df, ["x", "y"], target_bytes=total_bytes // 5 + 1
    )
    assert dict(rows_of(assignments_df, "doc_id", "shard")) == split(points, 0, 5)


def test_large_group_of_identical_documents_is_split_evenly(spark):
    docs_df = table(
        spark, "doc_id long, text string, x int", [(n, "same", 7) for n in range(400)]
    )
    sizes = bytes_by_shard(assign_kd_shards(docs_df, ["x"], shards=4).collect())
    assert sizes == dict.fromkeys(range(4), 500)


def test_edge_case_rows_get_same_slots_regardless_of_partitioning(spark):
    ids = [None, None, *range(len(EDGE_CASE_TEXTS) - 2)] * 2
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS * 2, ids))
    docs_df = docs_df.selectExpr(
        "*", "get(array(double('nan'), double('inf'), 1), doc_id % 4) AS x"
    )
    assignments_df = assign_kd_shards(docs_df, ["source", "x"], shards=4)
    assert sum(bytes_by_shard(assignments_df.collect()).values()) == 2 * sum(
        len((text or "").encode()) + 1 for text in EDGE_CASE_TEXTS
    )
    assert rows_of(assignments_df) == rows_of(
        assign_kd_shards(docs_df.repartition(5), ["source", "x"], shards=4)
    )


def test_written_shards_contain_every_document_in_slot_order(spark, location):
    docs_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, [None, *range(len(EDGE_CASE_TEXTS) - 1)])
    )
    docs_df = docs_df.union(docs_df)
    assignments_df = assign_kd_shards(docs_df, ["source"], shards=2)
    write_shards(docs_df, assignments_df, location)
    written_df = spark.read.parquet(location)
    assert rows_of(written_df, "document.*") == rows_of(docs_df)
    position_cols = ("shard", "slot")
    assert rows_of(written_df, *position_cols, "document.doc_id") == rows_of(
        assignments_df, *position_cols, "doc_id"
    )
    for path in Path(location).glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_empty_input_returns_no_rows(spark):
    assert assign_kd_shards(
        make_documents(spark, []), ["source"], target_bytes=100
    ).isEmpty()


def test_rejects_missing_conflicting_or_invalid_shard_options(spark):
    for options in ({}, {"shards": 2, "target_bytes": 9}, {"shards": 0}):
        with pytest.raises(ValueError):
            assign_kd_shards(make_documents(spark, ["a"]), ["source"], **options)
