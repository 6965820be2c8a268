"""Run one job from the command line.

    python -m aerolith flights.carrier_overconfidence /data/tables
    python -m aerolith sensors.activity_counts_stream /data/tables --out /data/out/activity

The job is ``aerolith.plans.<module>.<function>``. Without ``--out`` the
first rows are shown; with it the whole result is written as Parquet to a
new folder (an existing one is refused, never replaced).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from aerolith.session import build_session


def list_jobs() -> list[str]:
    """``module.function`` for every public function of ``aerolith.plans``
    whose parameters start with ``(spark, folder)``."""
    import aerolith.plans as plans
    names = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"aerolith.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                names.append(f"{info.name}.{name}")
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aerolith", description=__doc__.splitlines()[0])
    parser.add_argument("--list", action="store_true",
                        help="name every function taking (spark, folder): jobs and the query builders")
    parser.add_argument("job", nargs="?", help="module.function under aerolith.plans, e.g. flights.monthly_flight_counts")
    parser.add_argument("folder", nargs="?", help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", default="local[*]", help="Spark master for a local run")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(list_jobs()))
        return 0
    if not args.job or not args.folder:
        parser.error("a job and a folder are required")

    module_name, _, function_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"aerolith.plans.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if result.isStreaming:
        parser.error(f"{args.job} builds a streaming query; start it with aerolith.streaming.runner")
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
