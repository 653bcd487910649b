"""Run one job from the command line.

    python -m tidemark <job> <tables_dir> [--show N]

The job's result is computed in full (written to Spark's ``noop`` sink, or
shown when ``--show`` is given).  Jobs that publish write their tables to
the session's warehouse as part of the run.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidemark import jobs
from tidemark.session import configure


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main() -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of only computing")
    args = parser.parse_args()
    spark = configure(SparkSession.builder.appName(f"tidemark-{args.job}")).getOrCreate()
    result = catalog[args.job](spark, args.tables_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
