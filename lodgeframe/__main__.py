"""Run one job over an export folder from the command line.

    python -m lodgeframe host_ranking /data/exports --show 20
    spark-submit --py-files lodgeframe.zip lodgeframe/__main__.py listing_metrics /data/exports --save rentals.listing_metrics

Jobs are the functions of ``lodgeframe.plans.batch`` and
``lodgeframe.plans.workflows`` that take (spark, folder). The result is
shown, saved as a named table, or written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from lodgeframe.plans import batch, workflows
from lodgeframe.session import build_session
from lodgeframe.sources.store import replace_table

WORKFLOW_JOBS = {
    "build_rental_marts": workflows.build_rental_marts_job,
    "publish_layers": workflows.publish_layers,
    "load_review_export": workflows.load_review_export_job,
    "write_csv": workflows.write_csv_job,
    "replace_table": workflows.replace_table_job,
    "loaded_row_count": workflows.loaded_row_count_job,
    "dashboard_refresh": workflows.dashboard_refresh_job,
    "quality_report": workflows.quality_report_job,
}


def jobs() -> dict:
    """Every job that takes (spark, folder), by name."""
    found = {
        name: fn
        for name, fn in inspect.getmembers(batch, inspect.isfunction)
        if fn.__module__ == batch.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }
    return {**found, **WORKFLOW_JOBS}


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="lodgeframe", description="Run one rental analytics job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the raw exports as Parquet")
    out = parser.add_mutually_exclusive_group()
    out.add_argument("--show", type=int, default=20, help="print this many rows (default)")
    out.add_argument("--save", metavar="TABLE", help="create or replace this named table with the result")
    out.add_argument("--parquet", metavar="FOLDER", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"lodgeframe-{args.job}")
    result = available[args.job](spark, args.data_dir)
    if args.save:
        replace_table(result, args.save)
    elif args.parquet:
        result.write.mode("errorifexists").parquet(args.parquet)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
