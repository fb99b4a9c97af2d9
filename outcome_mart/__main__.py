"""Run one job from the command line.

    python -m outcome_mart JOB SOURCE_DIR [--show N] [--out PATH] [--master URL]
    python -m outcome_mart --list

``--out`` writes the result as Parquet (replacing PATH); otherwise the
first ``--show`` rows are printed.  Checkpoint and warehouse folders come
from the usual settings (``spark.checkpoint.dir``,
``outcome_mart.warehouse.dir``), which ``--conf KEY=VALUE`` can set.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from outcome_mart import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m outcome_mart", description="Run an outcome_mart job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result here as Parquet, replacing it")
    parser.add_argument("--master", default="local[*]", help="Spark master URL")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting KEY=VALUE")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.source_dir:
        parser.error("give a job name and a source folder, or --list")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    from outcome_mart.session import build_session

    extra = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, f"outcome_mart {args.job}", extra_conf=extra)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
