"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from lodgeframe import __main__ as cli


def test_jobs_are_found():
    found = cli.jobs()
    assert {"listing_metrics", "host_metrics", "check_marts", "build_rental_marts", "quality_report"} <= set(found)
    assert "Raw" not in found


def test_runs_and_saves(spark, small_dir):
    cli.main(["price_bounds", small_dir, "--save", "cli_price_bounds"])
    assert spark.table("cli_price_bounds").count() == 1


def test_writes_parquet_to_a_new_folder(spark, small_dir):
    import os
    import tempfile

    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "kpis")
    cli.main(["market_kpis", small_dir, "--parquet", folder])
    assert spark.read.parquet(folder).count() == 1
