"""Run one ledger job from the command line.

    spark-submit --py-files tallyspark.zip tallyspark/__main__.py <job> <ledger folder> [--out PATH] [--format csv]
    python -m tallyspark dashboard_month /data/ledger --show

Jobs are the public functions of ``tallyspark.plans``; with ``--out`` the
result is written to a new path, with ``--explain`` its physical plan is
printed, otherwise its first rows are shown.  Jobs that write tables do so
while the plan is built, so ``--explain`` still writes them.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tallyspark.plans import budgets, checks, entries, files, ingest, register, reports, setup, upkeep
from tallyspark.sources.csv_tables import write_csv

MODULES = (reports, budgets, register, entries, setup, ingest, files, checks, upkeep)


def jobs() -> dict:
    """Every job: a public function of the plans modules taking (spark, folder, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main() -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="tallyspark", description="Run one ledger job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder holding the ledger tables")
    parser.add_argument("--out", help="write the result to this new path")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of running")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"tallyspark {args.job}").getOrCreate()
    result = known[args.job](spark, args.folder)
    if args.explain:
        result.explain("formatted")
    elif not args.out:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
