"""Tests for the corpus pipeline and the CLI."""

from hashlib import sha256

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import desc, lit, raise_error

import corpus_pipeline
from martkit.cli import main
from martkit.llm import jobs
from martkit.llm.__main__ import JOBS
from martkit.session import materialize
from martkit.sources.warehouse import Warehouse
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def run_stages(spark, docs_df) -> dict:
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        results[name] = docs_df.collect()
    return results


def test_injected_rows_are_removed_at_the_expected_stage(spark, sample_dir):
    clean_df = jobs.read_corpus_table(spark, sample_dir)
    longest = clean_df.orderBy(desc("n_chars"), "doc_id").first()
    injected = [
        None,
        "12 34",
        generate_text(1, 200, "αβ γο λυ"),
        longest.text,
        longest.text + " end",
    ]
    injected = make_documents(spark, injected, range(1_000, 1_005)).withColumn(
        "lang", lit(None)
    )
    results = run_stages(spark, clean_df.union(injected))
    ids = {name: {row.doc_id for row in rows} for name, rows in results.items()}
    texts = {
        name: [row.text for row in rows] for name, rows in list(results.items())[:-1]
    }

    assert ids["language_id"] == {*range(clean_df.count()), 1_003, 1_004}
    assert sorted(texts["exact_dedup"]) == sorted(set(texts["language_id"]))
    assert ids["exact_dedup"] & {longest.doc_id, 1_003, 1_004} == {1_003, 1_004}
    assert ids["simhash_near_dedup"] & {1_003, 1_004} == {1_003}
    words_before, words_after = (
        " ".join(texts[name]).split() for name in ("simhash_near_dedup", "mix_sources")
    )
    assert abs(len(words_before) - len(words_after)) <= 10
    assert ids["mix_sources"] < ids["simhash_near_dedup"]
    assert sorted(
        (row.doc_id, row.decoded_sha256) for row in results["bpe_encode"]
    ) == sorted(
        (row.doc_id, sha256(row.text.encode()).hexdigest())
        for row in results["mix_sources"]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, stage):
    docs_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, [*range(len(EDGE_CASE_TEXTS) - 1), None])
    )
    result_df = materialize(stage(spark, docs_df.union(docs_df), "unused"), name)
    assert name == "bpe_encode" or result_df.dtypes == docs_df.dtypes
    assert set() < set(rows_of(result_df, "doc_id")) <= set(rows_of(docs_df, "doc_id"))


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_build_resumes_after_last_completed_stage(
    spark, sample_dir, larger_dir, location, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter(raise_error("stopped").isNull())

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in stages]
    expected = rows_of(corpus_pipeline.run(spark, sample_dir))

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(SparkRuntimeException, match="stopped"):
        corpus_pipeline.build_corpus(spark, sample_dir, location)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    report_df = corpus_pipeline.build_corpus(spark, sample_dir, location)

    assert rows_of(Warehouse(spark, location).read("bpe_encode")) == expected
    _, stage_names, rows_in, rows_out = zip(*rows_of(report_df))
    assert list(stage_names) == [name for name, _ in stages]
    assert (*rows_in, len(expected)) == (200, *rows_out)
    with pytest.raises(ValueError, match="was begun from"):
        corpus_pipeline.build_corpus(spark, larger_dir, location)


def test_job_runs_from_cli(spark, sample_dir, location):
    options = ["--data-dir", sample_dir, "--limit", "0", "--save", location]
    assert main(["count_document_tokens", *options], spark, JOBS) == 0
    assert rows_of(spark.read.parquet(location).groupBy("over_limit").count()) == [
        (True, 200)
    ]
