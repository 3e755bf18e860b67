"""Run a job from the command line (also through ``spark-submit``).

    python -m plinth list
    python -m plinth run borough_ranking /data/warehouse --show 20
    python -m plinth run listing_clean /data/warehouse --output /data/out/ranking
    python -m plinth ingest /landing/listings /state/listings
    python -m plinth load /landing/listings-2020-06-01.csv /tables/listings

``run`` calls the job ``<name>(spark, data_dir)`` from :mod:`plinth.plans` and either shows its
first rows or writes the whole result as Parquet. ``ingest`` processes every landed listings
file not yet processed. ``load`` replaces a listings table with one day's CSV export, unless the
export fails its checks. The session comes from ``spark-submit`` when there is one; otherwise a
local session is built.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import plinth.plans
from plinth.session import build_session


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of :mod:`plinth.plans` whose first two parameters are
    ``(spark, data_dir)``."""
    found = {}
    for info in pkgutil.iter_modules(plinth.plans.__path__):
        module = importlib.import_module(f"plinth.plans.{info.name}")
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else build_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m plinth", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (without --output)")
    run.add_argument("--output", help="write the whole result here as Parquet")
    ingest_cmd = commands.add_parser("ingest", help="process newly landed listings files")
    ingest_cmd.add_argument("landing")
    ingest_cmd.add_argument("state")
    ingest_cmd.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    load = commands.add_parser("load", help="replace a listings table with one day's CSV export")
    load.add_argument("csv")
    load.add_argument("table")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.command == "run":
        available = jobs()
        if args.job not in available:
            print(f"unknown job {args.job!r}; see 'python -m plinth list'", file=sys.stderr)
            return 2
        result = available[args.job](_session(), args.data_dir)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0
    if args.command == "load":
        from plinth.operators.quality import QualityGateError
        from plinth.plans import full_refresh

        try:
            table = full_refresh.load_file(_session(), args.csv, args.table)
        except (full_refresh.LoadRejected, QualityGateError) as err:
            print(f"not published: {err}", file=sys.stderr)
            return 1
        print(f"published {table.count()} listings")
        return 0
    from plinth.streaming import ingest

    layout = ingest.run_incremental_ingest(_session(), args.landing, args.state, fmt=args.format)
    ingest.ledger_table(_session(), layout).orderBy("landed_at", "source_file").show(
        1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
