"""The command-line runner lists every job and writes a job's result."""

import os

from waymark.__main__ import job_names, main


def test_every_job_is_listed():
    names = set(job_names())
    assert {"address_view", "run_delivery", "summary_statistics", "stream_new_addresses"} <= names
    assert "run_as_of" not in names and "chosen_delivery" not in names


def test_runner_writes_the_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "overview")
    main(["summary_overview", os.path.join(data_dir, "sf0.001"), "--delivery-id", "", "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].total_addresses > 0
    spark.conf.unset("waymark.delivery_id")
