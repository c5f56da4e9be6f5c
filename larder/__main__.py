"""Command line: run the daily refresh, the backfill, table creation or any
job of ``larder.plans`` over a folder of landed tables.

    python -m larder daily-refresh --root /data/landing --day 2024-03-31
    python -m larder backfill --root /data/landing
    python -m larder create-tables --root /data/landing
    python -m larder job stock.stock_value_by_store --root /data/landing --out /data/reports/value
"""

from __future__ import annotations

import argparse
import importlib

from larder.plans import runs
from larder.session import build_session


def _job(spec: str):
    module, _, name = spec.rpartition(".")
    if not module or not name:
        raise SystemExit(f"job must be <module>.<function> of larder.plans, got {spec!r}")
    return getattr(importlib.import_module(f"larder.plans.{module}"), name)


def main(argv=None) -> None:
    """Parse the command line and run the chosen entry point."""
    parser = argparse.ArgumentParser(prog="python -m larder", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily-refresh", "backfill", "create-tables", "job"):
        p = sub.add_parser(name)
        if name == "job":
            p.add_argument("spec", help="<module>.<function> in larder.plans, e.g. stock.stock_value_by_store")
            p.add_argument("--out", help="write the result as Parquet here instead of showing it")
        p.add_argument("--root", required=True, help="folder holding the landed <table>.parquet files")
        p.add_argument("--warehouse", help="folder for staged tables (default: spark.sql.warehouse.dir)")
        if name == "daily-refresh":
            p.add_argument("--day", help="run day (default: the last landed request day)")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app=f"larder {args.command}")
    if args.command == "daily-refresh":
        result = runs.daily_refresh_run(spark, args.root, run_day=args.day, warehouse=args.warehouse)
    elif args.command == "backfill":
        result = runs.backfill_run(spark, args.root, warehouse=args.warehouse)
    elif args.command == "create-tables":
        result = runs.create_staged_tables(spark, args.root, warehouse=args.warehouse)
    else:
        result = _job(args.spec)(spark, args.root)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            return
    result.show(1000, truncate=False)


if __name__ == "__main__":
    main()
