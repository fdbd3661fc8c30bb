"""Run one named analysis from the command line.

    spark-submit -m cohortlens NAME DATA_DIR [--out PATH] [--show N]
    python -m cohortlens NAME DATA_DIR [--out PATH] [--show N]

DATA_DIR holds the input tables as ``<table>.parquet``. With ``--out`` the
result is written as Parquet; otherwise the first rows are printed. Jobs that
write intermediate tables (reports, streams, CSV ingest) need
``spark.checkpoint.dir`` set to a folder shared by the cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cohortlens.plans.catalog import analyses_by_name


def main(argv: list[str] | None = None) -> None:
    catalog = analyses_by_name()
    parser = argparse.ArgumentParser(prog="cohortlens", description="Run a churn or customer-profile analysis.")
    parser.add_argument("name", choices=sorted(catalog))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"cohortlens-{args.name}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    result = catalog[args.name](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
