"""Appending jobs go on from the stored load in a new application."""

from __future__ import annotations

from martkit.plans import feed, sales
from martkit.streaming import jobs

from .conftest import sf_dir
from .helpers import make_source
from .test_feed import BASE, FEED


def _forget(spark):
    """What a new application starts with: no remembered results and an empty catalog."""
    sales.clear_cache()
    spark.sql(f"DROP DATABASE IF EXISTS {sales.NAMESPACE} CASCADE")


def test_a_new_application_appends_nothing_twice(spark):
    src = make_source(spark, sf_dir("sf0.001"), BASE, FEED)
    for job in (feed.incremental_load, jobs.feed_stream_load):
        first = sorted(map(tuple, job(spark, src).collect()))
        n = spark.table(f"{sales.NAMESPACE}.orders").count()
        _forget(spark)
        assert sorted(map(tuple, job(spark, src).collect())) == first
        assert len(first) == 2 and spark.table(f"{sales.NAMESPACE}.orders").count() == n
