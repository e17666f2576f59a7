"""Tables divided into folders are written without sorting each task's rows by folder."""

from __future__ import annotations

import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from martkit.operators.changes import initial_target, read_target, write_target
from martkit.session import files_kept_open

CONF = "spark.sql.maxConcurrentOutputFileWriters"


def _open_files(rows):
    """``rows`` with the number of files that the task writing them may keep open."""
    allowed = F.udf(lambda _: TaskContext.get().getLocalProperty(CONF), "string")
    return rows.withColumn("allowed", allowed(F.lit(1)))


def test_buckets_are_written_side_by_side(spark, scratch_dir):
    path = os.path.join(scratch_dir, "side_by_side")
    write_target(initial_target(_open_files(spark.range(50)), "id"), path, dynamic=False)
    stored = read_target(spark, path)
    assert stored.count() == 50
    assert int(stored.select("allowed").distinct().first()[0] or 0) >= 8


def test_the_setting_is_put_back(spark):
    before = spark.conf.get(CONF, None)
    with files_kept_open(spark):
        assert int(spark.conf.get(CONF)) > 0
    assert spark.conf.get(CONF, None) == before
