"""Command line: run one query over a data folder and write its rows.

    python -m fleetpulse list
    python -m fleetpulse run cpu_mem_alerts --data /data/telemetry --out /reports/cpu_mem
    python -m fleetpulse run window_net_stats --data /data/telemetry --out /tables/net --format parquet

Queries are the ``*_from(spark, data_dir)`` functions of the ``plans`` and
``streaming`` modules, named without the suffix. CSV output has a header and
writes NULL as an empty field.
"""

from __future__ import annotations

import argparse
import importlib
import sys

_MODULES = (
    "fleetpulse.plans.cpu_mem",
    "fleetpulse.plans.net_disk",
    "fleetpulse.plans.windows",
    "fleetpulse.plans.samples",
    "fleetpulse.plans.topics",
    "fleetpulse.plans.audits",
    "fleetpulse.plans.health",
    "fleetpulse.plans.ingest",
    "fleetpulse.plans.merge",
    "fleetpulse.plans.outages",
    "fleetpulse.plans.tuning",
    "fleetpulse.plans.wide",
    "fleetpulse.streaming.live",
)


def available_queries() -> dict:
    """Query name -> ``(spark, data_dir) -> DataFrame`` function."""
    found = {}
    for name in _MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_from") and not attr.startswith("_") and callable(getattr(module, attr)):
                found[attr[: -len("_from")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run a query and write its rows")
    run.add_argument("query")
    run.add_argument("--data", required=True, help="folder holding the raw tables")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", choices=("csv", "parquet"), default="csv")
    run.add_argument("--single-file", action="store_true", help="one CSV part file (small outputs only)")
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'list'")

    from fleetpulse.session import build_session
    from fleetpulse.sources.sinks import write_report

    spark = build_session(app_name=f"fleetpulse-{args.query}")
    rows = queries[args.query](spark, args.data)
    if args.format == "csv":
        write_report(rows, args.out, single_file=args.single_file)
    else:
        rows.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
