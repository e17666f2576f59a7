"""The stored model under changes, repeated loads, and text exports with line breaks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martkit.plans import exports, releases, sales, sync
from martkit.session import dataset_dir
from martkit.sources.csv_io import write_csv
from martkit.sources.snapshots import latest_snapshot, publish, read_snapshot_table
from martkit.streaming import jobs

from .conftest import sf_dir
from .helpers import FEED_SCHEMA, line, make_source
from .test_feed import BASE, FEED, change


def _deliver(spark, src, rows):
    (spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append")
     .parquet(f"{src}/order_line_feed.parquet"))


def test_changes_reach_only_their_parts_and_only_once(spark):
    src = make_source(spark, sf_dir("sf0.001"), BASE + [line(4, "Di Fox", "Saw")], FEED)
    out = sorted(map(tuple, sync.sync_model(spark, src, ids_per_part=2)
                     .select("Row_ID", "id", "sales").collect()))
    # Line 1 is held out, 2 is deleted, 102 lacks its city.
    held = {r[0] for r in sales.cleaned(spark, src).where("in_holdout").select("Row_ID").collect()}
    kept = [i for i in (1, 2, 3, 4) if i not in held]
    after = {1: 111.0, 3: 100.0, 4: 100.0}
    want = [(i, n, after[i]) for n, i in enumerate(kept, 1) if i != 2]
    want += [(100, len(kept) + 1, 100.0), (101, len(kept) + 2, 100.0)]
    assert out == sorted(want)
    root = dataset_dir(spark, src, "synced_model")
    first = latest_snapshot(spark, root)
    sync.sync_model(spark, src, ids_per_part=2)
    assert latest_snapshot(spark, root) == first
    _deliver(spark, src, [change(20, 6, "update", 101, sales=7.0),
                          change(8, 6, "update", 100, sales=1.0)])
    later = {r["Row_ID"]: r["sales"] for r in sync.sync_model(spark, src, ids_per_part=2).collect()}
    assert later[101] == 7.0 and later[100] == 100.0
    second = latest_snapshot(spark, root)
    touched = {p for p, f in second.folders["orders"].items() if first.folders["orders"].get(p) != f}
    assert touched == {(len(kept) + 1) // 2}


def test_totals_follow_deliveries(spark):
    src = make_source(spark, sf_dir("sf0.001"), BASE, FEED[:3])
    jobs.live_sales_totals(spark, src)
    _deliver(spark, src, FEED[3:6])
    _deliver(spark, src, FEED[6:] + [change(30, 9, "update", 100, "Dee Park", market="EU",
                                            order_date="2021-05-06", sales=8.5)])
    got = sorted(map(tuple, jobs.live_sales_totals(spark, src, max_files_per_trigger=1).collect()))
    assert [(m, str(d), s, n) for m, d, s, _, _, n in got] == [
        ("EU", "2021-05-01", 8.5, 1), ("US", "2020-01-01", 311.0, 3)]


def test_readers_see_one_load_and_can_finish_with_it(spark, scratch_dir):
    schema = spark.range(1).schema
    root = os.path.join(scratch_dir, "snapshots")
    folders = {}
    for load in (1, 2):
        spark.range(load * 10).write.parquet(f"{root}/t{load}")
        folders[load] = {"t": {0: f"{root}/t{load}"}, "u": {0: f"{root}/t{load}"}}
    assert latest_snapshot(spark, root) is None
    began = publish(spark, root, folders[1], "1")
    publish(spark, root, folders[2], "2")
    assert read_snapshot_table(spark, began, "t", schema).count() == 10
    seen = latest_snapshot(spark, root)
    assert {read_snapshot_table(spark, seen, t, schema).count() for t in "tu"} == {20}
    publish(spark, root, folders[1], "1")
    assert latest_snapshot(spark, root).note == "1"


def test_fingerprint_follows_content_only(spark):
    rows = spark.createDataFrame([(1, None, "a"), (2, "a", None), (2, "a", None)],
                                 "i int, x string, y string")
    of = lambda df: releases.content_fingerprint({"t": df})
    assert of(rows) == of(rows.repartition(3).orderBy(F.desc("i")))
    others = [rows.distinct(), rows.withColumn("x", F.lit("a")),
              rows.select("i", F.col("y").alias("x"), F.col("x").alias("y"))]
    assert len({of(rows), *map(of, others)}) == 4


def test_history_of_loads(spark):
    src = make_source(spark, sf_dir("sf0.001"), BASE, FEED)
    rows = releases.load_history(spark, src).orderBy("run_no").collect()
    assert [(r["run_no"], r["kind"]) for r in rows] == [
        (1, "full"), (2, "append"), (3, "append"), (4, "full")]
    added = [tuple(r)[4:] for r in rows]
    assert added[0] == added[3] and set(added[2]) == {0} and added[1][-1] == 2
    prints = [r["source_fingerprint"] for r in rows]
    assert prints[0] == prints[3] != prints[1] == prints[2]
    assert sorted(r["loaded_at"] for r in rows) == [r["loaded_at"] for r in rows]


def test_text_export_with_line_breaks(spark):
    # Made-up notes with line breaks, quotes and commas.
    lines = [line(i, "Ana Ray", "Anvil", note=f'first, "line"\n{i}\r\nlast') for i in range(1, 8)]
    src = make_source(spark, sf_dir("sf0.001"), lines)
    expected = {tuple(r) for r in sales.refresh_model(spark, src).collect()}
    folder = f"{src}/text"
    for name in ("country_aliases", "model_columns"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    write_csv(sales.raw_lines(spark, src), f"{folder}/order_lines.csv")
    got = {tuple(r) for r in exports.refresh_from_text(spark, folder).collect()}
    assert {r for r in got if r[0] != "rows"} == expected
    assert {("rows", "read", 7), ("rows", "main", 6), ("rows", "holdout", 1),
            ("rows", "orders", 6)} <= got
    with open(f"{folder}/order_lines.csv/part-99.csv", "w") as out:
        out.write("Row_ID,Order_ID\n1,a,too many\n")
    with pytest.raises(Exception):
        exports.refresh_from_text(spark, folder)
    assert spark.table(f"{sales.NAMESPACE}.orders").count() == 6
