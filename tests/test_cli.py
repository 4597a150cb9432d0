"""The command-line runner writes a job's result and lists every job."""

import json
import os
import tempfile

from cohortspark.__main__ import jobs, main

from .conftest import sf_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "lab_window_median" in out and "cohort_table" in out
    assert "wearable_study " not in out
    assert len(jobs()) >= 70


def test_runs_a_job_and_a_declared_plan(spark):
    out = os.path.join(tempfile.mkdtemp(), "afib")
    assert main(["first_afib", sf_dir("sf0.01"), out]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["person_id", "first_afib_entry_date"] and got.count() > 0
    plan_file = os.path.join(tempfile.mkdtemp(), "plan.json")
    with open(plan_file, "w") as fh:
        json.dump({"cohort": {"source": "heart_failure"},
                   "features": [{"name": "statin", "source": "FirstStatinsData", "anchor": "cohort",
                                 "range": [0, None], "aggregate": "first"}]}, fh)
    wide = os.path.join(tempfile.mkdtemp(), "wide")
    assert main(["cohort_table", sf_dir("sf0.01"), wide, "--plan", plan_file]) == 0
    cols = spark.read.parquet(wide).columns
    assert cols == ["person_id", "heart_failure_entry_date", "first_statins_entry_date"]
