"""Run one job from the command line.

    python -m waymark deliver /data/address_tables --ledgers /data/geocoding
    python -m waymark new_addresses /data/address_tables --as-of 2026-01-14T15:00:00Z
    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt waymark/__main__.py \\
        summary_statistics /data/address_tables --delivery-id DELIVERY_20260114 --output /reports/x

``deliver`` makes a real delivery: it takes participants and questionnaire from the tables
folder and keeps its ledgers, exports and reports in the ``--ledgers`` folder, where the next
run finds them. The first run copies the ledgers of the tables folder, if it has any. All other
jobs only read the tables folder and leave no lasting change.

The job's result is written as Parquet to ``--output`` (replacing what is there) or,
without it, its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from waymark.plans import jobs
from waymark.session import configure

DELIVER = "deliver"


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="waymark", description="Run one address delivery job.")
    parser.add_argument("job", choices=[DELIVER, *job_names()])
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs and ledgers")
    parser.add_argument("--ledgers", help=f"folder of the lasting ledgers, for {DELIVER}")
    parser.add_argument("--as-of", help=f"run instant, ISO text in UTC ({DELIVER}: now, if left out)")
    parser.add_argument("--delivery-id", help="delivery to report on, export or roll back ('' for all)")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when there is no --output")
    args = parser.parse_args(argv)
    if (args.job == DELIVER) != (args.ledgers is not None):
        parser.error(f"--ledgers goes with {DELIVER}, and only with it")

    spark = configure(SparkSession.builder.appName(f"waymark {args.job}")).getOrCreate()
    if args.as_of:
        spark.conf.set(jobs.AS_OF_KEY, args.as_of)
    if args.delivery_id is not None:
        spark.conf.set(jobs.DELIVERY_KEY, args.delivery_id)
    if args.job == DELIVER:
        result = jobs.lasting_delivery(spark, args.tables_dir, args.ledgers, jobs.run_as_of(spark) if args.as_of else None)
    else:
        result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
