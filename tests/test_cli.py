"""The command-line runner lists jobs and writes one job's result."""

from __future__ import annotations

from kiezmarkt import cli
from tests.conftest import data_dir


def test_runs_a_job(spark, scratch):
    out = f"{scratch}/totals"
    assert cli.main(["marketplace_totals", data_dir("sf0.001"), out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].total > 0
