"""The command line lists jobs and runs one into a Parquet output."""

import os

from shelfscope import __main__ as cli


def test_runs_a_job_to_parquet(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(scratch_dir, "cli-weekly")
    assert cli.main(["weekly_sales", data_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
