"""The command line runs a job and writes its result."""

from __future__ import annotations

import json
import os

import pytest

from milepost.__main__ import main


def test_cli_writes_a_result(spark, tiny_dir, scratch):
    out = os.path.join(scratch, "postmiles")
    assert main(["postmile_numeric", tiny_dir, "--cores", "2", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert spark.range(3).count() == 3


def test_cli_rejects_unknown_jobs(tiny_dir):
    with pytest.raises(SystemExit):
        main(["no_such_job", tiny_dir])


def test_cli_rejects_options_that_a_job_does_not_take(tiny_dir):
    with pytest.raises(SystemExit):
        main(["postmile_numeric", tiny_dir, "--years", "2013"])
