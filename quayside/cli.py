"""Command line for scheduled runs, e.g. with spark-submit.

    spark-submit quayside/cli.py daily --source /landing/2025-12-03 --warehouse /wh --date 2025-12-03
    spark-submit quayside/cli.py land  --source /landing/2025-12-03 --warehouse /wh [--date D]
    spark-submit quayside/cli.py stage --warehouse /wh [--date D ...]
    spark-submit quayside/cli.py salvage --warehouse /wh [--date D ...]
    spark-submit quayside/cli.py core  --warehouse /wh
    spark-submit quayside/cli.py as-of --warehouse /wh --cutoff 2025-12-02 --output /wh/as_of/2025-12-02

Every command prints a small report and exits non-zero when a delivery was
rejected or a table could not be rebuilt, so a scheduler can alert on it.
Rerunning a command for the same date is safe.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from pyspark.sql import SparkSession

from quayside import fs
from quayside.plans import daily, staging
from quayside.functions.timing import load_clock
from quayside.plans.core import rebuild_as_of, rebuild_core
from quayside.plans.salvage import salvage_rejected_dates
from quayside.session import build_session
from quayside.sources.landing import land_batch_outcomes


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily", "land"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="folder holding one day's delivered files")
        p.add_argument("--warehouse", required=True)
        p.add_argument("--date", type=date.fromisoformat, default=None, help="delivery date (default: today)")
    p = sub.add_parser("stage")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--date", type=date.fromisoformat, action="append", default=None,
                   help="stage only these dates (default: every delivered date)")
    p = sub.add_parser("salvage")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--date", type=date.fromisoformat, action="append", default=None,
                   help="salvage only these dates (default: every rejected date)")
    p = sub.add_parser("core")
    p.add_argument("--warehouse", required=True)
    p = sub.add_parser("as-of")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--cutoff", type=date.fromisoformat, required=True)
    p.add_argument("--output", required=True, help="folder for the as-of tables, apart from current CORE")
    return parser


def run(spark: SparkSession, argv: list[str]) -> int:
    """Run one command; returns the process exit code."""
    args = _parser().parse_args(argv)
    roots = daily.layer_roots(args.warehouse)
    if args.command == "daily":
        day = args.date or load_clock().batch_date
        result = daily.run_day(spark, args.source, args.warehouse, day)
        for o in result.staged:
            print(f"{o.table_name}\t{o.ingest_date}\t{o.status}\t{o.rows_cnt}\t{o.reason}")
        for name, error in result.core.errors.items():
            print(f"not rebuilt: {name}: {error}")
        return 1 if result.rejected or result.core.errors else 0
    if args.command == "land":
        for entity, day, present, rows in land_batch_outcomes(spark, args.source, roots["raw"], args.date):
            print(f"{entity}\t{day}\t{'landed' if present else 'missing'}\t{rows if present else ''}")
        return 0
    if args.command == "stage":
        outcomes = staging.stage_all(spark, roots["raw"], roots["stg"], dates=args.date)
        for o in outcomes:
            print(f"{o.table_name}\t{o.ingest_date}\t{o.status}\t{o.rows_cnt}\t{o.reason}")
        return 1 if any(o.status == "rejected" for o in outcomes) else 0
    if args.command == "salvage":
        quarantine = fs.join(args.warehouse, "quarantine")
        for row in salvage_rejected_dates(spark, roots["raw"], roots["stg"], quarantine, dates=args.date).collect():
            print("\t".join(str(value) for value in row))
        return 0
    staged = daily.staged_frames(spark, roots["stg"])
    if args.command == "core":
        result = rebuild_core(spark, staged, roots["core"], days=daily.newest_staged_dates(spark, roots["stg"]))
        for name, rows in sorted(result.rows.items()):
            print(f"{name}\t{rows}")
        for name, error in result.errors.items():
            print(f"not rebuilt: {name}: {error}")
        return 1 if result.errors else 0
    result = rebuild_as_of(spark, staged, fs.join(args.output), args.cutoff, dates=daily.all_staged_dates(spark, roots["stg"]))
    print(f"fact_orders\t{result.fact.count()}\t{result.fact_date or ''}")
    for day in result.passed_over:
        print(f"passed over: orders of {day} lack their items or payments")
    return 0


def main(argv: list[str] | None = None) -> int:
    """Build a session with the recommended settings and run one command."""
    args = sys.argv[1:] if argv is None else argv
    _parser().parse_args(args)  # usage errors and --help exit before any session starts
    return run(build_session(app_name="quayside"), args)


if __name__ == "__main__":
    sys.exit(main())
