"""Run one job from the command line.

    python -m flipline JOB TABLES_DIR [--out PATH] [--master URL] [--show N]

Writes the job's result as Parquet to ``--out`` when given, else shows rows.
"""

from __future__ import annotations

import argparse
import inspect

from flipline import jobs
from flipline.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="flipline", description="Run one flipline job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--partitions", type=int, default=8, help="shuffle partitions")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"flipline-{args.job}", shuffle_partitions=args.partitions)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
