"""The command-line runner lists jobs and stores a job's result."""

import os
import tempfile

from airlens.__main__ import main
from airlens.jobs import catalogue
from airlens.plans import reports


def test_list_and_run(spark, small, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(catalogue()) and "daily_report" in listed
    out = os.path.join(tempfile.mkdtemp(prefix="airlens-cli-"), "daily")
    assert main(["daily_report", small, out]) == 0
    stored = spark.read.parquet(out)
    want = reports.daily_report(spark, small)
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
