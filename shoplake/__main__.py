"""Command line: ``python -m shoplake JOB SHOP_FOLDER [--output FOLDER] [--tables FOLDER] [--show N]``.

Runs one job over the shop stored in SHOP_FOLDER and writes its result as
Parquet to FOLDER (or shows the first N rows). Jobs that keep tables or progress
of their own put them under ``--tables``; run again with the same folder, a
streaming job goes on from where it stopped.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shoplake.catalog import JOBS


def main(argv=None) -> None:
    """Run one job from the command line."""
    parser = argparse.ArgumentParser(prog="shoplake")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("shop")
    parser.add_argument("--output", help="folder for the result as Parquet")
    parser.add_argument("--tables", help="lasting folder for the job's own tables and progress")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    if args.tables and "output" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no tables of its own")
    spark = SparkSession.builder.appName(f"shoplake-{args.job}").getOrCreate()
    result = job(spark, args.shop, output=args.tables) if args.tables else job(spark, args.shop)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
