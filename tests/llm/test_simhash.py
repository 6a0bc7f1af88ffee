"""Tests comparing SimHash fingerprints and near-duplicate groups with brute force."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from martkit.llm import hamming, jobs
from martkit.llm.simhash import drop_near_duplicates, fingerprint_texts, simhash_groups
from tests.comparing import rows_of, table
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[n : n + 4]), 42) for n in shingle_starts]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_close_pairs(fingerprints: dict, max_distance: int) -> list:
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((fingerprints[left] ^ fingerprints[right]) & ALL_BITS).bit_count()
        <= max_distance
    ]


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir"])
def test_job_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    texts = rows_of(jobs.read_corpus_table(spark, data_dir), "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    component_ids = reference_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )
    result_df = jobs.group_near_duplicates(spark, data_dir)
    assert rows_of(result_df, "doc_id", "fingerprint", "component_id") == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    result_df = fingerprint_texts(make_documents(spark, ["\tÉté  IN Paris "]))
    assert result_df.select(
        col("fingerprint") == xxhash64(lit("Été in paris"))
    ).first()[0]


@pytest.mark.parametrize(
    "distance, planned_for, block_rows",
    [(4, 10**3, 1 << 17), (4, 10**10, 16), (0, 1, 99), (7, 1, 64)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, planned_for, block_rows
):
    segments = hamming.plan_segments(planned_for, distance)
    monkeypatch.setattr(hamming, "plan_segments", lambda *_: segments)
    rng = random.Random(distance)

    def flip_bits(value: int, num_flips: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    values = [rng.getrandbits(64) for _ in range(250)]
    values += [
        flip_bits(value, rng.choice([distance, distance + 1])) for value in values
    ]
    values += [
        flip_bits(values[0], rng.randint(1, 6), bit_width=14) for _ in range(150)
    ]
    for _ in range(40):
        values.append(flip_bits(values[-1], distance))
    signed_values = {value - 2**63 for value in values}
    fingerprints_df = table(spark, "fingerprint long", zip(signed_values))
    edges = hamming.build_hamming_edges(fingerprints_df, distance, block_rows).collect()
    expected = find_close_pairs({value: value for value in signed_values}, distance)
    assert reference_connected_components(
        signed_values, edges
    ) == reference_connected_components(signed_values, expected)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    fingerprints_df = spark.range(4_096).toDF("fingerprint")
    assert 4_095 <= hamming.build_hamming_edges(fingerprints_df, 4).count() <= 3 * 4_095


@pytest.mark.parametrize("count", [0, 10**6, 10**11])
@pytest.mark.parametrize("distance", range(9))
def test_segment_radii_cover_hamming_distance(count, distance):
    assert (
        sum(segment.radius + 1 for segment in hamming.plan_segments(count, distance))
        == distance + 1
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(1, 3_000)
    other_text = generate_text(2, 300)
    texts = [
        text + " more",
        text,
        text.upper(),
        other_text,
        other_text,
        generate_text(3, 300),
        None,
        " ",
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [4, 9, None, 5, 5, None, 8, 7])
    )
    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, texts[5]), (4, texts[0]), (5, other_text), (7, " ")]
    assert rows_of(deduplicated_df, "doc_id", "text") == expected
    assert rows_of(
        simhash_groups(docs_df), "doc_id", "component_id", "component_size"
    ) == [
        (None, None, 1),
        (None, 4, 3),
        (4, 4, 3),
        (5, 5, 2),
        (5, 5, 2),
        (7, 7, 2),
        (8, 7, 2),
        (9, 4, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
