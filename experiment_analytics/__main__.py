"""Run one analysis from the command line.

    python -m experiment_analytics login_report /data/experiments
    python -m experiment_analytics cohort_report /data/experiments --output /out/cohorts --format parquet
    python -m experiment_analytics --list

The analysis is looked up by name among the functions of ``(spark, data_dir)`` in
``plans.analyses``, ``plans.monitoring``, ``plans.jobs``, ``streaming.queries``,
``streaming.incremental`` and ``streaming.conversions``. Without ``--output`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ["experiment_analytics.plans.analyses", "experiment_analytics.plans.monitoring",
           "experiment_analytics.plans.jobs", "experiment_analytics.streaming.queries",
           "experiment_analytics.streaming.incremental", "experiment_analytics.streaming.conversions"]


def analyses() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and \
                    all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="experiment_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--target", help="where a job keeps its table, so that the next run builds on it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master (default: as set by spark-submit, else local[*])")
    parser.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)
    table = analyses()
    if args.list or not args.analysis:
        for name, fn in sorted(table.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.analysis not in table or not args.data_dir:
        parser.error(f"unknown analysis {args.analysis!r} or missing data_dir (see --list)")
    if args.target and "target" not in inspect.signature(table[args.analysis]).parameters:
        parser.error(f"{args.analysis} stores no table, so it takes no --target")
    from experiment_analytics.session import build_session
    spark = build_session(args.master)
    df = table[args.analysis](spark, args.data_dir, **({"target": args.target} if args.target else {}))
    if args.output:
        df.write.mode("overwrite").format(args.format).option("header", True).save(args.output)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
