"""Run one job over a folder of tables and store its result.

    python -m airlens list
    python -m airlens JOB FOLDER OUTPUT [--format parquet|csv]

The result is written into OUTPUT, which must not exist yet.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from airlens.jobs import catalogue


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="airlens", description="Air-quality analytics jobs on Spark.")
    parser.add_argument("job", help="job name, or 'list' to print the names")
    parser.add_argument("folder", nargs="?", help="folder holding aqi_readings, aqi_feed, monitor_sites, state_areas")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder or not args.output:
        parser.error(f"give a job name from 'list', a folder and an output; unknown job: {args.job}")
    spark = SparkSession.builder.appName(f"airlens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
