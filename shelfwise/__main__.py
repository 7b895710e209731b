"""Run one job from the command line and write its result.

    python -m shelfwise list
    python -m shelfwise <job> <tables_dir> <output_path> [--job-dir folder] [--format parquet|json] [--master local[*]]
    python -m shelfwise catalog_from_files <ratings.jsonl> <metadata.jsonl> <catalog_path>
    python -m shelfwise search_catalog <catalog_path> <output_path> [--year 2004] [--author John] [--rating-min 3.6] [--rating-max 4.3]

Jobs are the functions of the `shelfwise.plans` modules that take (spark, tables_dir). Those
that also take a job folder keep their tables there and go on from them in the next run.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from functools import partial

from shelfwise.operators import catalog, search
from shelfwise.plans import (
    catalog_jobs,
    ingest_jobs,
    model_jobs,
    report_jobs,
    request_jobs,
    sketch_jobs,
    stream_jobs,
)

MODULES = [catalog_jobs, request_jobs, report_jobs, ingest_jobs, sketch_jobs, model_jobs, stream_jobs]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) in (["spark", "tables_dir"], ["spark", "tables_dir", "job_dir"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwise")
    parser.add_argument("job")
    parser.add_argument("paths", nargs="*")
    parser.add_argument("--job-dir", help="folder in which ingest, refresh and stream jobs keep their tables")
    parser.add_argument("--year", type=int)
    parser.add_argument("--author")
    parser.add_argument("--rating-min", type=float)
    parser.add_argument("--rating-max", type=float)
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:36} {doc}")
        return 0
    criteria = {name: getattr(args, name) for name in ("year", "author", "rating_min", "rating_max") if getattr(args, name) is not None}
    if args.job == "catalog_from_files":
        run = catalog.catalog_from_files
    elif args.job == "search_catalog":
        run = lambda spark, path: search.search(catalog_jobs.saved_catalog(spark, path), **criteria)
    elif args.job in jobs:
        run = jobs[args.job]
        if args.job_dir:
            if "job_dir" not in inspect.signature(run).parameters:
                parser.error(f"{args.job} keeps no tables between runs")
            run = partial(run, job_dir=args.job_dir)
    else:
        parser.error(f"no job {args.job}; see 'list'")
    if len(args.paths) != (3 if args.job == "catalog_from_files" else 2):
        parser.error("give the input and an output path")
    if args.job == "search_catalog" and not criteria:
        parser.error("give at least one criterion")
    from shelfwise.session import get_session
    spark = get_session(app_name=f"shelfwise-{args.job}", master=args.master)
    *inputs, output = args.paths
    writer = run(spark, *inputs).write.mode("overwrite")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(output)
    else:
        writer.parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
