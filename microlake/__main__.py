"""Run one job: ``python -m microlake JOB DATA_DIR [--out PATH] [--format parquet] [--show N]``.

Without ``--out`` the first rows are printed; with it the result is written there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from microlake.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="microlake", description="Run a microlake job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"microlake-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
