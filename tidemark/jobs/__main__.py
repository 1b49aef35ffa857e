"""Run one job and print its rows: ``python -m tidemark.jobs NAME DATA_DIR [LIMIT]``.

``--stores`` names the shared folder of stores that stay between runs, ``--as-of`` the clock
to run at. A job that fails ends the process with its error and a status other than 0.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from inspect import signature

from pyspark.sql import SparkSession

from tidemark.jobs.registry import JOBS


def main(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark.jobs", epilog="jobs: " + ", ".join(sorted(JOBS)))
    parser.add_argument("name", choices=sorted(JOBS), metavar="NAME")
    parser.add_argument("data_dir", metavar="DATA_DIR", help="the catalog's folder")
    parser.add_argument("limit", metavar="LIMIT", nargs="?", type=int, default=20, help="rows to print")
    parser.add_argument("--stores", help="shared folder of stores that stay between runs")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="clock to run at, such as 2026-06-20T10:30")
    given = parser.parse_args(argv)
    options = {k: v for k, v in (("stores", given.stores), ("as_of", given.as_of)) if v is not None}
    unknown = options.keys() - signature(JOBS[given.name]).parameters.keys()
    if unknown:
        parser.error(f"{given.name} does not take {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"tidemark-{given.name}").getOrCreate()
    JOBS[given.name](spark, given.data_dir, **options).show(given.limit, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
