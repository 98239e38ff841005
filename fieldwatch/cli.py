"""Command line: run one job over a folder of tables.

    spark-submit fieldwatch/cli.py list
    spark-submit fieldwatch/cli.py run consent_aging --tables /data/monitoring --output /dwh/consent_aging
    spark-submit fieldwatch/cli.py explain submission_summary --tables /data/monitoring
    python -m fieldwatch run submission_summary_from_store --tables /store
    python -m fieldwatch run submission_summary --tables /data/monitoring --param as_of=2024-01-25T21:00:00

A job's result is written as Snappy Parquet to ``--output`` (replacing the
previous copy once complete) or, without it, its first rows are printed.
``explain`` prints the job's formatted physical plan (scans with their pushed
filters and read schema, exchanges, joins) without running the final query;
jobs that write or stream do their writing while the plan is built.
``--param name=value`` sets a job parameter; values are converted to the type
of the parameter's default (numbers, comma-separated lists, seconds for
durations).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from fieldwatch.plans import exports, messages, monitoring, store, streams

JOB_MODULES = (monitoring, exports, messages, streams, store)


def jobs() -> dict:
    """Every job of the plans modules: public functions taking (spark, folder, ...)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _convert(text: str, default):
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if isinstance(default, (tuple, list)):
        return tuple(p.strip() for p in text.split(",") if p.strip())
    if isinstance(default, dt.timedelta):
        return dt.timedelta(seconds=float(text))
    return text


def parse_params(fn, pairs: list[str]) -> dict:
    signature = inspect.signature(fn).parameters
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in signature:
            raise SystemExit(f"unknown parameter {name!r}; known: {', '.join(list(signature)[2:])}")
        default = signature[name].default
        out[name] = _convert(value, None if default is inspect.Parameter.empty else default)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldwatch", description="Run field-monitoring jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with <table>.parquet for each table, or with the files that a file job reads")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    run.add_argument("--show", type=int, default=20, help="rows to print without --output")
    explain = sub.add_parser("explain", help="print a job's physical plan")
    explain.add_argument("job")
    explain.add_argument("--tables", required=True, help="folder with <table>.parquet for each table, or with the files that a file job reads")
    explain.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        raise SystemExit(f"unknown job {args.job!r}; run 'list' to see the jobs")

    from fieldwatch.session import build_session

    spark = build_session(f"fieldwatch-{args.job}")
    fn = registry[args.job]
    result = fn(spark, args.tables, **parse_params(fn, args.param))
    if args.command == "explain":
        result.explain("formatted")
        return 0
    if args.output:
        written = exports.export_parquet(result, args.output)
        print(f"{args.job}: {written.count()} rows written to {args.output}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
