"""Tests for exact deduplication."""

import pytest
from pyspark.sql.functions import col, length

from martkit.llm import jobs
from martkit.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates, md5
from tests.comparing import assert_equals_sql, rows_of
from tests.llm.corpus import make_documents, with_conflicting_columns

TEXTS = ["ab", "ba", "ab", None, "", "Ab", "ab ", "ba", "ab"]
parametrize_hashes = pytest.mark.parametrize(
    "content_hash", [md5, length], ids=["md5", "colliding"]
)


@parametrize_hashes
def test_marks_only_byte_identical_texts_as_duplicates_despite_hash_collisions(
    spark, content_hash
):
    documents = with_conflicting_columns(make_documents(spark, TEXTS))
    assert rows_of(mark_exact_duplicates(documents, content_hash=content_hash)) == [
        (0, 0, 3, True),
        (1, 1, 2, True),
        (2, 0, 3, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (7, 1, 2, False),
        (8, 0, 3, False),
    ]


@parametrize_hashes
@pytest.mark.parametrize(
    "keep, ids", [("smallest", [0, 1, 3, 5, 6]), ("largest", [4, 5, 6, 7, 8])]
)
def test_deduplication_keeps_one_full_row_per_text(spark, content_hash, keep, ids):
    documents = with_conflicting_columns(make_documents(spark, TEXTS))
    deduplicated = drop_exact_duplicates(
        documents, keep=keep, content_hash=content_hash
    )
    assert deduplicated.columns == documents.columns
    assert rows_of(deduplicated) == rows_of(documents.filter(col("doc_id").isin(ids)))


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_prefers_non_null_ids_and_deduplicates_identical_rows(spark, keep):
    documents = make_documents(spark, ["a", "a", "b", "b", "c"], [None, 1, 2, 2, None])
    assert rows_of(mark_exact_duplicates(documents, keep=keep)) == [
        (None, None, 1, True),
        (None, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 2, True),
        (2, 2, 2, True),
    ]
    deduplicated = drop_exact_duplicates(documents.union(documents), keep=keep)
    assert rows_of(deduplicated, "doc_id", "text") == [(None, "c"), (1, "a"), (2, "b")]


def test_long_texts_differing_in_last_byte_are_not_duplicates(spark):
    documents = make_documents(spark, ["x" * 2_000_000 + suffix for suffix in "aba"])
    assert rows_of(mark_exact_duplicates(documents), "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_empty_input_returns_empty_output(spark):
    documents = make_documents(spark, [])
    assert (
        mark_exact_duplicates(documents).isEmpty()
        and drop_exact_duplicates(documents).isEmpty()
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir"])
def test_job_matches_equivalent_sql(spark, request, data):
    job = jobs.group_exact_duplicates
    data_dir = request.getfixturevalue(data)
    assert_equals_sql(job(spark, data_dir), job, data_dir)
