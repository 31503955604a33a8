"""Run one named job: ``python -m tractwise <job> <tables_dir> [--out <path>] [--show N]``.

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from tractwise import jobs
from tractwise.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"])


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tractwise")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet (a new path)")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
