"""``python -m returnlens CSV_DIR OUT_DIR``: the reporting job from CSV files.

Reads ``product_returns``, ``product_catalog`` and ``customer_accounts`` below
CSV_DIR (other names can be given), writes the reports and the dashboard bundle to OUT_DIR and prints the
closing summary. Malformed input ends the job with an error.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from returnlens.plans.report_job import run_report_job_from_csv


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m returnlens", description="Reports on product returns from CSV files.")
    parser.add_argument("csv_dir", help="folder with the three CSV tables")
    parser.add_argument("out_dir", help="folder for the reports and the dashboard bundle")
    for table, name in (("returns", "product_returns"), ("products", "product_catalog"), ("customers", "customer_accounts")):
        parser.add_argument(f"--{table}", default=name, help=f"file or folder of the {table} in CSV_DIR (default: {name})")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("returnlens").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    run_report_job_from_csv(spark, options.csv_dir, options.out_dir, returns=options.returns, products=options.products,
                            customers=options.customers).show(truncate=False)


if __name__ == "__main__":
    main()
