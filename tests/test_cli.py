"""The command-line runner lists jobs and writes a job's result."""

import os

from murmuration.__main__ import main


def test_runner_resumes_a_feed_from_its_work_folder(spark, data_dir, scratch):
    work = os.path.join(scratch, "feed")
    tables_dir = os.path.join(data_dir, "sf0.001")
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    assert main(["tweet_feed", "--tables", tables_dir, "--work-dir", work, "--topics", os.path.join(scratch, "topics"), "--out", first]) == 0
    assert main(["tweet_feed", "--tables", tables_dir, "--work-dir", work, "--topics", os.path.join(scratch, "topics"), "--out", second]) == 0
    assert spark.read.parquet(first).count() > 0
    assert spark.read.parquet(second).count() == 0
