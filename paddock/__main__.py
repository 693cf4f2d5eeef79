"""Run one job from the command line.

    python -m paddock <job> <landing folder> [--out <folder>] [--show N]

With ``--out`` the job's result is written there as Parquet (the folder must
not exist yet); otherwise its first rows are printed. Jobs that write snapshots,
staging or warehouse tables do so below the session's output root either way.
"""

from __future__ import annotations

import argparse
import inspect

from paddock import jobs
from paddock.config import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_") and n != "classified_payloads")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result to this new folder as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
