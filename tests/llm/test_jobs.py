"""Tests that run every corpus job on empty and all-null tables."""

import pytest

from martkit.llm.__main__ import JOBS
from tests.comparing import table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "nulls"])
def blank_tables(spark, request, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    for name, schema in SCHEMAS.items():
        null_rows = [(None,) * (schema.count(",") + 1)] * request.param
        table(spark, schema, null_rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), request.param


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_one_row_per_eligible_input_row(spark, blank_tables, name):
    data_dir, input_count = blank_tables
    expected_count = 0 if name == "find_nearest_neighbours" else input_count
    assert len(JOBS[name](spark, data_dir).collect()) == expected_count
