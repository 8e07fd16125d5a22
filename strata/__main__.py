"""Command line: list the jobs, or run one over a folder of tables.

    python -m strata list
    python -m strata run category_statistics /data/catalog --out /data/marts/category_statistics
    python -m strata run tag_statistics /data/catalog --show 20
    python -m strata watch /data/catalog --state /data/state --every "5 minutes"

A job is any ``*_job(spark, folder)`` function of the plan and streaming
modules; its name is the function name without ``_job``.  ``watch`` keeps the
warehouse and its marts current with the landed files until it is stopped.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = (
    "strata.plans.marts",
    "strata.plans.responses",
    "strata.plans.extract",
    "strata.plans.ingest",
    "strata.plans.promote",
    "strata.plans.net_changes",
    "strata.plans.archive",
    "strata.plans.audit",
    "strata.plans.cycle",
    "strata.plans.dimensions",
    "strata.plans.name_repair",
    "strata.plans.star_schema",
    "strata.plans.refresh",
    "strata.plans.corrections",
    "strata.plans.fetching",
    "strata.plans.reconcile",
    "strata.streaming.monitors",
    "strata.streaming.loading",
    "strata.streaming.marts",
    "strata.streaming.warehouse",
)


def jobs() -> dict[str, tuple[object, str]]:
    """Job name -> (function, one-line description)."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_") and attr != "promote_job":
                fn = getattr(module, attr)
                base = getattr(module, attr[: -len("_job")], None)
                doc = (fn.__doc__ or (base.__doc__ if base is not None else None) or "").strip().splitlines()
                found.setdefault(attr[: -len("_job")], (fn, doc[0] if doc else ""))
    return dict(sorted(found.items()))


def keep_current(folder: str, state: str, every: str, master: str | None = None) -> None:
    """Run the streaming warehouse over ``folder`` until it fails or is interrupted."""
    from strata.plans.ingest import known_staging
    from strata.session import build_session
    from strata.streaming.sources import stream_table
    from strata.streaming.warehouse import StreamingWarehouse

    spark = build_session(master)
    warehouse = StreamingWarehouse(spark, state, known_staging(spark, folder))
    warehouse.keep_running(stream_table(spark, folder, "landed_lines"), every)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of <table>.parquet files")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out", help="write the result here as Parquet (the folder must not exist)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--state", help="keep the state of promotions, ingestion and streams here, so that later runs take only what is new")
    watch = sub.add_parser("watch", help="ingest landed files, promote them and update the marts until stopped")
    watch.add_argument("folder", help="folder of landed_lines.parquet, to which new files are added, and of the staging tables")
    watch.add_argument("--state", required=True, help="keep staging, warehouse, marts and checkpoints here")
    watch.add_argument("--every", default="5 minutes", help="how often to look for new files")
    for command in (run, watch):
        command.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, (_, doc) in registry.items():
            print(f"{name}\t{doc}")
        return 0
    if args.command == "watch":
        keep_current(args.folder, args.state, args.every, args.master)
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m strata list`", file=sys.stderr)
        return 2
    from strata.session import STATE_SETTING, build_session

    spark = build_session(args.master)
    if args.state:
        spark.conf.set(STATE_SETTING, args.state)
    result = registry[args.job][0](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
