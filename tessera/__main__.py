"""Run one job from the command line.

    python -m tessera JOB INPUT_FOLDER [--output PATH] [--show N]

INPUT_FOLDER holds the input tables as ``<name>.parquet``. With ``--output`` the job's result
is written there as Parquet; otherwise ``--show`` rows of it are printed. ``python -m tessera
--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tessera.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(catalog)))
        return 0
    if args.job not in catalog or not args.input:
        parser.error(f"unknown job {args.job!r} or missing input folder; see --list")
    spark = SparkSession.builder.appName(f"tessera {args.job}").getOrCreate()
    result = catalog[args.job](spark, args.input)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
