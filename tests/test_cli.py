"""Tests for running jobs from the command line."""

from datetime import date

import pytest

from martkit.cli import JOBS, main
from martkit.plans.loading.journal import JOURNAL


def test_every_job_prints_help(capsys):
    for job_name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([job_name, "--help"])
        assert f"martkit {job_name}" in capsys.readouterr().out


def test_options_are_passed_to_job_and_result_is_saved(spark, sample_dir, location):
    args = [
        "rfm_metrics",
        "--data-dir",
        sample_dir,
        "--as-of",
        "2023-06-30",
        "--save",
        location,
    ]
    assert main(args, spark) == 0
    latest_order_date = (
        spark.read.parquet(location).selectExpr("max(last_order_date)").first()[0]
    )
    assert latest_order_date <= date(2023, 6, 30)


def test_batch_range_is_loaded_and_journalled(spark, sample_dir, location, capsys):
    path_args = ["--data-dir", sample_dir, "--warehouse-dir", location]
    assert (
        main(["run_journalled_load", *path_args, "--runs", "2024-12-30.."], spark) == 0
    )
    capsys.readouterr()
    assert (
        main(["read_published", "--warehouse-dir", location, "--table", JOURNAL], spark)
        == 0
    )
    assert "|2024-12-30..|" in capsys.readouterr().out


def test_strict_mode_exits_nonzero_on_rule_violations(
    spark, awkward_dir, empty_dir, capsys
):
    assert main(["check_rule", "--data-dir", empty_dir, "--strict"], spark) == 0
    assert main(["check_rule", "--data-dir", awkward_dir, "--strict"], spark) == 1
    assert "state_known" in capsys.readouterr().err
