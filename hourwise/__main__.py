"""Run one job and write its result: python -m hourwise JOB INPUT_DIR OUTPUT_DIR."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from hourwise.plans.catalog import JOBS
from hourwise.session import prepare


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_dir", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("output_dir", help="where the job's result is written as Parquet")
    args = parser.parse_args()
    spark = prepare(SparkSession.builder.appName(f"hourwise-{args.job}").getOrCreate())
    JOBS[args.job](spark, args.input_dir).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
