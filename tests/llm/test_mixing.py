"""Tests for mixing sources to target weights."""

from collections import Counter, defaultdict

import pytest

from martkit.llm import jobs
from martkit.llm.mixing import MixConfig, cyclic_weights, mix_corpus, plan_mix
from tests.comparing import rows_of, settings, table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

SCHEMA = "doc_id long, text string, source string, n_chars long"


def words(text) -> int:
    return len((text or "").encode().split())


@pytest.fixture(scope="module")
def corpus(spark):
    """Return ten-word documents from sources a, b, c and null (700, 10, 110 and 180 words)."""
    sources = ["a"] * 70 + ["b"] + ["c"] * 11 + [None] * 18
    texts = [f" {n}\t" + "word  " * 9 for n in range(100)]
    return table(spark, SCHEMA, zip(range(100), texts, sources, map(len, texts)))


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = [None, "😀", "\uffff", "b", "B", "", "b"]
    weights_df = cyclic_weights(table(spark, "source string", zip(sources)), (1, 2, 3))
    assert dict(weights_df.collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "\uffff": 1,
        "😀": 2,
        None: 3,
    }


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(corpus):
    # b is capped at 30 and c at 330; a and null share the other 640 words equally.
    plan_rows = plan_mix(corpus, MixConfig(cyclic_weights(corpus, (1, 2, 3)))).collect()
    assert {row.source: row.target for row in plan_rows} == {
        "a": 320,
        "b": 30,
        "c": 330,
        None: 320,
    }
    taken_by_source = defaultdict(list)
    for row in sorted(plan_rows, key=lambda row: row.key):
        taken_by_source[row.source].append(row.taken)
    assert taken_by_source == {
        "a": [10] * 32 + [0] * 38,
        "b": [30],
        "c": [30] * 11,
        None: [20] * 14 + [10] * 4,
    }


def test_caps_source_that_exceeds_its_cap_only_after_redistribution(spark, corpus):
    weights_df = table(
        spark, "source string, weight int", [("a", 3), ("b", 4), ("c", 3)]
    )
    plan_df = plan_mix(corpus, MixConfig(weights_df))
    assert dict(plan_df.groupBy("source").sum("taken").collect()) == {
        "a": 640,
        "b": 30,
        "c": 330,
        None: 0,
    }


def test_mixed_corpus_matches_planned_word_counts(spark, corpus):
    config = MixConfig(cyclic_weights(corpus, (1, 2, 3)), share=0.934)
    planned_counts = Counter(dict(rows_of(plan_mix(corpus, config), "doc_id", "taken")))
    original_texts = dict(rows_of(corpus, "doc_id", "text"))
    docs_df = with_conflicting_columns(corpus)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = mix_corpus(docs_df, config, length="n_chars")
        rows = mixed_df.collect()
    assert mixed_df.dtypes == docs_df.dtypes
    actual_counts = Counter()
    for row in rows:
        assert original_texts[row.doc_id].startswith(row.text) and row.n_chars == len(
            row.text
        )
        actual_counts[row.doc_id] += words(row.text)
    assert actual_counts == planned_counts and actual_counts.total() == 934
    assert [
        words(row.text) for row in rows if row.text != original_texts[row.doc_id]
    ] == [7, 7]


def test_plan_depends_on_seed_but_not_on_partitioning(spark, corpus):
    weights_df = cyclic_weights(corpus, (1,))
    plan_rows = rows_of(plan_mix(corpus, MixConfig(weights_df)), "doc_id", "taken")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert plan_rows == rows_of(
            plan_mix(corpus.repartition(7), MixConfig(weights_df)), "doc_id", "taken"
        )
    assert plan_rows != rows_of(
        plan_mix(corpus, MixConfig(weights_df, seed=1)), "doc_id", "taken"
    )


def test_plan_accepts_custom_size_column(corpus):
    plan_df = plan_mix(corpus, MixConfig(cyclic_weights(corpus, (1,))), size="n_chars")
    assert rows_of(plan_df, "doc_id", "size") == rows_of(corpus, "doc_id", "n_chars")


def test_meets_source_budgets_with_edge_case_and_duplicate_rows(spark):
    ids = [*range(len(EDGE_CASE_TEXTS) - 2), None, None]
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS, ids))
    docs_df = docs_df.union(docs_df)
    config = MixConfig(cyclic_weights(docs_df, (1, 2, 3)))
    plan_rows = plan_mix(docs_df, config).collect()
    assert sorted(row.size for row in plan_rows) == sorted(
        map(words, EDGE_CASE_TEXTS * 2)
    )
    assert all(0 <= row.taken <= 3 * row.size for row in plan_rows)
    for source, target in {(row.source, row.target) for row in plan_rows}:
        assert (
            abs(sum(row.taken for row in plan_rows if row.source == source) - target)
            <= 0.5
        )
    word_counts = [words(row.text) for row in mix_corpus(docs_df, config).collect()]
    assert (
        min(word_counts) > 0
        and 0 <= sum(row.taken for row in plan_rows) - sum(word_counts) <= 3
    )


def test_job_approximately_preserves_total_word_count(spark, sample_dir):
    total_words, sampled_words = (
        jobs.mix_sources(spark, sample_dir).groupBy().sum("size", "taken").first()
    )
    assert abs(total_words - sampled_words) <= 10


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus_produces_empty_mix(spark, texts):
    docs_df = make_documents(spark, texts)
    config = MixConfig(cyclic_weights(docs_df, (1, 2)))
    assert rows_of(plan_mix(docs_df, config), "target", "taken") == [(0.0, 0)] * len(
        texts
    )
    assert mix_corpus(docs_df, config).isEmpty()
