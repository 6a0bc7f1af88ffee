"""Every job with a SQL equivalent must match it exactly and use only scalable physical plans.

Jobs run on the sample dataset, on edge-case data with skewed groups split, and on empty tables.
"""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from martkit.cli import JOBS
from martkit.operators.slices import MIN_ROWS_SETTING
from martkit.plans import get_equivalent_sql
from martkit.session import materialize, run_concurrently
from tests.comparing import assert_equals_sql, get_physical_plan, settings

EXACT_JOBS = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# Identify the running job with a Spark local property, since child threads inherit it.
OWNER = "tests.job"


@pytest.fixture(scope="module")
def unscalable_steps(spark):
    """Yield a runner that lists unscalable operators in every DataFrame a job writes or returns."""
    dataframe_cls = type(spark.range(0))
    plans_by_job = defaultdict(list)
    original_write = dataframe_cls.write.fget

    def spy_write(df):
        plans_by_job[spark.sparkContext.getLocalProperty(OWNER)].append(
            get_physical_plan(df)
        )
        return original_write(df)

    def find_unscalable_operators(name, job):
        spark.sparkContext.setLocalProperty(OWNER, name)
        plans_by_job[name].append(get_physical_plan(job()))
        return [
            op
            for plan in plans_by_job.pop(name)
            for op in UNSCALABLE_OPERATORS
            if op in plan
        ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(spy_write))
        yield find_unscalable_operators


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request, unscalable_steps):
    """Run the selected comparisons concurrently, since Spark is mostly idle on small tables."""
    data_dir = request.getfixturevalue(request.param)

    def compare(name):
        def run_and_verify():
            result = JOBS[name](spark, data_dir)
            assert_equals_sql(result, JOBS[name], data_dir)
            return result

        return unscalable_steps(name, run_and_verify)

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    slicing_conf = {MIN_ROWS_SETTING: "2"} if request.param == "awkward_dir" else {}
    with settings(spark, slicing_conf), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(compare, name) for name in job_names}


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_equivalent_sql(comparisons, name):
    assert comparisons[name].result() == []


def test_plan_check_detects_cross_join_upstream_of_materialized_table(
    spark, unscalable_steps
):
    pairs_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))

    def job():
        return run_concurrently(spark, lambda: materialize(pairs_df, "pairs"))[0]

    assert unscalable_steps("pairs", job) == ["BroadcastNestedLoopJoin"]
