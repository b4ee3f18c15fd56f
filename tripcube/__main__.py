"""Run one job from the command line and print its rows.

    python -m tripcube surge_hotspots /data/trips
    python -m tripcube driver_pay_share /data/trips --rows 50
"""

from __future__ import annotations

import argparse
import inspect

from tripcube import jobs
from tripcube.session import local_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tripcube", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the four input tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default="*", help="local cores, e.g. 8 or *")
    args = parser.parse_args(argv)
    spark = local_session(cores=args.master)
    getattr(jobs, args.job)(spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
