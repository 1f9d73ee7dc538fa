"""Run one job over a data folder and write its result as Parquet.

    python -m kiezmarkt.cli JOB DATA_FOLDER OUTPUT_FOLDER [--master local[8]]
    python -m kiezmarkt.cli --list

DATA_FOLDER holds one Parquet table per name (listings.parquet, sellers.parquet, ...).
OUTPUT_FOLDER must not exist yet. Writing jobs also keep their own outputs below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kiezmarkt.plans import jobs, learn, market
from kiezmarkt.session import WORK_FOLDER, build_session
from kiezmarkt.streaming import jobs as streams


def available_jobs() -> dict[str, object]:
    """Every public ``(spark, folder)`` job of the plans and streaming modules, by name."""
    found: dict[str, object] = {}
    for module in (market, jobs, learn, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output_folder", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--work-folder", default=None,
                        help="shared folder where writing and streaming jobs resume an earlier run")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not (args.data_folder and args.output_folder):
        parser.error("give a known job, a data folder and an output folder (see --list)")
    spark = build_session(f"kiezmarkt-{args.job}", master=args.master,
                          conf={WORK_FOLDER: args.work_folder} if args.work_folder else None)
    result = registry[args.job](spark, args.data_folder)
    result.write.mode("errorifexists").parquet(args.output_folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
