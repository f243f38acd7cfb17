"""The command-line entry point runs a job and stores its rows."""

from __future__ import annotations

import os

import pytest

from shelfcast import jobs
from shelfcast.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "replenishment_recommendation" in names and "product_daily_stream" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_runs_a_job_and_refuses_an_existing_output(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "recs")
    assert main(["replenishment_recommendation", source, out], spark=spark) == 0
    stored = spark.read.parquet(out)
    assert stored.count() == jobs.replenishment_recommendation(spark, source).count()
    with pytest.raises(Exception):
        main(["replenishment_recommendation", source, out], spark=spark)
    assert main(["evaluation_report", source, str(tmp_path / "scores"), "--format", "json"], spark=spark) == 0
    with pytest.raises(SystemExit):
        main(["no_such_job", source, str(tmp_path / "x")], spark=spark)
