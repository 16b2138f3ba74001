"""Run one query from the command line.

    python -m campaignscope marketing_report --tables /data/marketing --show 28
    python -m campaignscope rate_by_feature --tables /data/marketing --output /data/out/rate_by_feature

The Spark session comes from the environment (spark-submit settings or defaults); jobs that
write need ``spark.checkpoint.dir`` to name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .catalog import QUERIES


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="campaignscope", description="Campaign-response analytics on Spark")
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("--tables", required=True, help="folder holding contacts.parquet, campaigns.parquet, ...")
    parser.add_argument("--output", help="write the result as Parquet here (replaced whole)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"campaignscope-{args.query}").getOrCreate()
    result = QUERIES[args.query](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
