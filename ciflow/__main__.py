"""Run one job: ``python -m ciflow JOB DATA_DIR [--output PATH | --show N]``.

With ``--output`` the result is written as Parquet (replacing what is there);
otherwise its first rows are printed.  The session is the one Spark provides
(for example under spark-submit), or a local one; the web UI stays off unless
configured.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from ciflow.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ciflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="one of: " + ", ".join(sorted(JOBS)))
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"ciflow {args.job}")
    if not SparkConf().contains("spark.ui.enabled"):
        builder = builder.config("spark.ui.enabled", "false")  # a batch run needs no web page
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
