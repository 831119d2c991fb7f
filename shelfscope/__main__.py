"""Command line: run one job over a data folder.

    python -m shelfscope JOB DATA_DIR [--output PATH] [--show N] [--master URL]

``JOB`` is any report, load, publish or streaming job (``--list`` names
them).  With ``--output`` the result is written as Parquet; otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shelfscope.plans import runners
from shelfscope.session import build_session
from shelfscope.streaming import jobs as streaming_jobs

HELPERS = {"raw_tables", "star_of", "layout_of", "deliveries_of", "product_rates"}


def available_jobs() -> dict:
    found = {}
    for module in (runners, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            summary = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32} {summary}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; use --list")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
