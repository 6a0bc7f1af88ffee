"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    """Write a data directory whose documents and pages tables hold each edge-case text twice."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    documents = make_documents(spark, EDGE_CASE_TEXTS * 2)
    documents.write.parquet(f"{data_dir}/documents.parquet")
    pages = documents.selectExpr(
        "doc_id AS page_id", "left(text, 9) AS url", "text AS html"
    )
    pages.selectExpr("page_id", "concat('x:', url, '/') AS url", "html").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    return data_dir
