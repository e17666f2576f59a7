"""Profiles that add up delivery by delivery, against counts over all rows so far."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from martkit.functions.missing import MISSING_TOKENS
from martkit.plans.delivery_profiles import profile_deliveries

from .conftest import sf_dir
from .helpers import FEED_SCHEMA, line, make_source
from .test_feed import change


def _check(found: pd.DataFrame, rows: pd.DataFrame) -> None:
    """``found``: the profile of one delivery; ``rows``: everything delivered until then."""
    assert len(found) == 21
    for r in found.itertuples():
        values = rows[r.column_name]
        kept = values[values.notna() & ~values.isin(MISSING_TOKENS)]
        assert (r.n_rows, r.n_missing) == (len(rows), len(rows) - len(kept))
        assert abs(r.n_distinct_est - kept.nunique()) <= 0.05 * kept.nunique()
        if values.dtype == float and len(kept):
            n = len(kept)
            assert (kept < r.median_est).sum() <= 0.52 * n and (kept <= r.median_est).sum() >= 0.48 * n
            assert (kept == r.median_est).any()
        else:
            assert pd.isna(r.median_est)


def test_every_delivery_equals_a_profile_of_all_rows_so_far(spark):
    for name in ("sf0.001", "odd"):
        src = sf_dir(name)
        got = profile_deliveries(spark, src).toPandas()
        first = pd.read_parquet(os.path.join(src, "order_lines.parquet"))
        feed = pd.read_parquet(os.path.join(src, "order_line_feed.parquet"))
        feed = feed[feed["Change_Type"].isin(["insert", "update"])].drop_duplicates("Change_Seq")
        days = feed["Arrived_At"].dt.date
        assert got["delivery_no"].max() == days.nunique()
        for number in (0, 1, days.nunique() // 2, days.nunique()):
            until = feed[days.isin(sorted(days.unique())[:number])]
            _check(got[got["delivery_no"] == number], pd.concat([first, until[first.columns]]))


def test_later_runs_add_new_deliveries_and_the_rest_of_the_newest_day(spark):
    src = make_source(spark, sf_dir("sf0.001"), [line(1, "Ann Lee", "Saw", sales=1.0)],
                      [change(1, 1, "insert", 10, sales=3.0)])
    assert profile_deliveries(spark, src).count() == 42
    more = spark.createDataFrame([change(1, 1, "insert", 10, sales=3.0),
                                  change(2, 1, "update", 10, sales=5.0),
                                  change(3, 1, "delete", 10)], FEED_SCHEMA)
    next_day = spark.createDataFrame([change(4, 1, "insert", 11, sales=7.0)], FEED_SCHEMA)
    next_day = next_day.withColumn("Arrived_At", F.expr("Arrived_At + INTERVAL 1 DAY"))
    more.union(next_day).write.mode("append").parquet(f"{src}/order_line_feed.parquet")
    got = profile_deliveries(spark, src).where("column_name = 'Sales'").orderBy("delivery_no")
    assert [(r.delivery_no, r.n_rows, round(r.n_distinct_est)) for r in got.collect()] == [
        (0, 1, 1), (1, 3, 3), (2, 4, 4)]
