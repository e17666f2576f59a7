"""A whole feed is merged without writing the merge's target first."""

from __future__ import annotations

import datetime
import os

from martkit.operators import changes, key_filter
from martkit.operators.changes import latest_changes, merged_once
from martkit.operators.key_filter import split_by_keys
from martkit.streaming import live_totals
from tests.helpers import FEED_SCHEMA, LINE_SCHEMA, line


def test_changes_move_once(spark):
    base = spark.range(100).selectExpr("id AS k", "'a' AS v")
    changes = spark.createDataFrame([(1, "update", 2, "new")], "seq bigint, kind string, k bigint, v string")
    merged = merged_once(base, changes, "k", "seq", "kind", ["v"])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    # Changes are grouped by key and joined there; the lines that may have changed come to them.
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 2


def test_merge_of_a_whole_feed(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
    changes = spark.createDataFrame([(5, "update", 2, "new"), (4, "update", 2, "old"),
                                     (6, "delete", 3, None), (7, "insert", 9, "d")],
                                    "seq bigint, kind string, k bigint, v string")
    merged = merged_once(base, changes, "k", "seq", "kind", ["v"])
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "new"), (9, "d")]


def test_a_delivery_finds_its_newest_changes_once(spark, scratch_dir, monkeypatch):
    folder = os.path.join(scratch_dir, "newest_once")
    live_totals.start_totals(spark.createDataFrame([line(1, "Ann", "Saw")], LINE_SCHEMA), folder)
    found = []

    def latest(*how):
        found.append(how)
        return latest_changes(*how)

    for module in (changes, live_totals):
        monkeypatch.setattr(module, "latest_changes", latest, raising=False)
    now = datetime.datetime(2024, 1, 1)
    news = spark.createDataFrame([(n, 1, now, "update", *line(1, "Ann", "Saw", sales=10.0 * n))
                                  for n in (1, 2)], FEED_SCHEMA)
    columns = news.columns[5:]
    for delivery in (0, 1):  # the second delivery repeats changes that were applied before
        live_totals.apply_delivery(spark, folder, news, delivery, columns)
        assert [r["sales"] for r in live_totals.read_totals(spark, folder).collect()] == [20.0]
    assert len(found) == 2


def test_rows_without_a_changed_key_are_not_joined(spark, monkeypatch):
    joined = []

    def split(rows, keys, key):
        parts = split_by_keys(rows, keys, key)
        joined.append(parts[0].count())
        return parts

    monkeypatch.setattr(key_filter, "split_by_keys", split)
    rows = spark.range(20_000).selectExpr("id AS k", "id AS v")
    left = key_filter.without_keys(rows, spark.range(50).selectExpr("id * 1000 AS k"), "k")
    assert left.columns == ["k", "v"]
    assert left.count() == 20_000 - 20 and left.where("k % 1000 = 0").isEmpty()
    assert joined[0] < 2_000
