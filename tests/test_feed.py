"""Change-feed jobs: merge by sequence, streams that survive restarts, incremental loads."""

from __future__ import annotations

import datetime
import os
import tempfile


from martkit.operators import changes
from martkit.operators.changes import (initial_target, live_rows, merge_into_target,
                                       read_target, write_target)
from martkit.operators.key_filter import split_by_keys
from martkit.plans import feed, sales
from martkit.streaming import feed_stream as fs
from martkit.streaming import jobs

from .conftest import sf_dir
from .helpers import FEED_SCHEMA, LINE_SCHEMA, line, make_source

T0 = datetime.datetime(2025, 1, 1, 0, 30)

BASE = [line(1, "Ana Ray", "Anvil"), line(2, "Bo Lind", "Clamp", order="O-2"),
        line(3, "Cy Moe", "Bolt", order="O-3")]


def change(seq, batch, kind, row_id, customer="Ana Ray", product="Anvil", **kw):
    values = line(row_id, customer, product, **kw)
    if kind == "delete":
        values = (row_id,) + (None,) * 21
    return (seq, batch, T0 + datetime.timedelta(hours=batch), kind) + values


# Made-up changes: an update, a late older update, a delete, a redelivery in a later
# batch, and new lines (one incomplete).
FEED = [
    change(10, 1, "update", 1, sales=111.0),
    change(12, 2, "delete", 2),
    change(11, 3, "update", 2, sales=5.0),
    change(13, 3, "insert", 100, "Dee Park", "Vise", order="O-9", city="Denver"),
    change(10, 4, "update", 1, sales=111.0),
    change(14, 4, "insert", 101, "Ana Ray", "Anvil", order="O-9"),
    change(15, 5, "insert", 102, "Eve Stone", "Saw", city=""),
    change(9, 5, "update", 1, sales=999.0),
]


def _merged(rows):
    return sorted((r["Row_ID"], r["Customer_Name"], r["Sales"]) for r in rows)


def test_merge_applies_newest_change_once(spark):
    base = spark.createDataFrame(BASE, spark.read.parquet(
        os.path.join(sf_dir("sf0.001"), "order_lines.parquet")).schema)
    changes = spark.createDataFrame(FEED, FEED_SCHEMA)
    path = tempfile.mkdtemp(prefix="martkit-merge-") + "/t"
    cols = [c for c in base.columns if c != "Row_ID"]
    out = feed.merge_feed(spark, base, changes, path, cols)
    expected = [(1, "Ana Ray", 111.0), (3, "Cy Moe", 100.0), (100, "Dee Park", 100.0),
                (101, "Ana Ray", 100.0), (102, "Eve Stone", 100.0)]
    assert _merged(out.collect()) == expected
    merge_into_target(spark, path, changes, "Row_ID", "Change_Seq", "Change_Type", cols)
    assert _merged(live_rows(read_target(spark, path)).collect()) == expected


def _land(spark, rows, folder, name):
    """Deliver ``rows`` as one more file in the landing folder."""
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    return fs.read_feed_stream(spark, folder, schema, max_files_per_trigger=1)


def test_dedupe_stream_survives_restart(spark):
    land = tempfile.mkdtemp(prefix="martkit-land-")
    run = tempfile.mkdtemp(prefix="martkit-run-")
    _land(spark, FEED[:4], land, "b1")
    fs.run_until_caught_up(fs.dedupe_changes(_stream(spark, land), f"{run}/out", f"{run}/ck"))
    _land(spark, FEED[4:], land, "b2")
    fs.run_until_caught_up(fs.dedupe_changes(_stream(spark, land), f"{run}/out", f"{run}/ck"))
    seqs = sorted(r[0] for r in spark.read.parquet(f"{run}/out").select("Change_Seq").collect())
    assert seqs == [9, 10, 11, 12, 13, 14, 15]


def test_upsert_stream_equals_batch_merge_after_restart(spark):
    base = spark.createDataFrame(BASE, spark.read.parquet(
        os.path.join(sf_dir("sf0.001"), "order_lines.parquet")).schema)
    cols = [c for c in base.columns if c != "Row_ID"]
    land = tempfile.mkdtemp(prefix="martkit-land-")
    run = tempfile.mkdtemp(prefix="martkit-run-")
    target = f"{run}/table"
    write_target(initial_target(base, "Row_ID"), target, dynamic=False)
    _land(spark, FEED[:3], land, "b1")
    fs.run_until_caught_up(fs.upsert_stream(spark, _stream(spark, land), target, f"{run}/ck", cols))
    _land(spark, FEED[3:], land, "b2")
    fs.run_until_caught_up(fs.upsert_stream(spark, _stream(spark, land), target, f"{run}/ck", cols))
    assert _merged(live_rows(read_target(spark, target)).collect()) == [
        (1, "Ana Ray", 111.0), (3, "Cy Moe", 100.0), (100, "Dee Park", 100.0),
        (101, "Ana Ray", 100.0), (102, "Eve Stone", 100.0)]


def test_batch_counts_and_running_profile(spark):
    land = tempfile.mkdtemp(prefix="martkit-land-")
    run = tempfile.mkdtemp(prefix="martkit-run-")
    _land(spark, FEED, land, "b1")
    q1, q2 = fs.batch_counts(_stream(spark, land), f"{run}/out", f"{run}/ck")
    fs.run_until_caught_up(q1)
    fs.run_until_caught_up(q2)
    got = {(r["Batch_ID"], r["Change_Type"]): (r["n_delivered"], r["n_changes"])
           for r in fs.read_batch_counts(spark, f"{run}/out").collect()}
    assert got[(4, "update")] == (1, 1) and got[(3, "insert")] == (1, 1)
    cols = [c for c in spark.createDataFrame([], FEED_SCHEMA).columns][5:]
    fs.run_until_caught_up(fs.running_missing_counts(_stream(spark, land), cols,
                                                     f"{run}/prof", f"{run}/ck2"))
    prof = {r["column_name"]: (r["n_changes"], r["n_missing"])
            for r in fs.read_missing_counts(spark, f"{run}/prof", cols).collect()}
    assert prof["City"] == (6, 1) and prof["Order_ID"] == (6, 0)


def test_incremental_load_appends_once(spark):
    src = make_source(spark, sf_dir("sf0.001"), BASE * 1, FEED)
    sales.clear_cache()
    out = {r["change_seq"]: r for r in feed.incremental_load(spark, src).collect()}
    assert sorted(out) == [13, 14]
    stored_orders = spark.table(f"{sales.NAMESPACE}.orders")
    main_rows = sales.main_part(spark, src).count()
    assert stored_orders.count() == main_rows + 2
    assert out[13]["id"] == main_rows + 1 and out[14]["id"] == main_rows + 2
    customers = {r["customer_name"]: r["id"] for r in
                 spark.table(f"{sales.NAMESPACE}.customer").collect()}
    assert out[13]["customer_id"] == customers["Dee Park"]
    assert out[14]["customer_id"] == customers["Ana Ray"]
    again = {r["change_seq"]: r for r in feed.incremental_load(spark, src).collect()}
    assert again == out
    assert spark.table(f"{sales.NAMESPACE}.orders").count() == main_rows + 2
    assert {r[0]: r[1] for r in sales.load_snowflake(spark, src).collect()}["orders"] == main_rows


def test_new_lines_meet_only_logged_changes_of_their_ranges(spark, monkeypatch):
    monkeypatch.setattr(feed, "LOG_RANGE", 2)
    src = make_source(spark, sf_dir("sf0.001"), BASE, FEED)
    sales.clear_cache()
    first = sorted(map(tuple, feed.incremental_load(spark, src).collect()))
    assert [r[1] for r in first] == [13, 14]
    log = f"{sales.prepare_append(spark, src, 'incremental')}/loaded_changes"
    assert {f for f in os.listdir(log) if "=" in f} == {"_seq_range=6", "_seq_range=7"}
    assert sorted(map(tuple, feed.incremental_load(spark, src).collect())) == first


def test_stream_jobs_go_on_where_they_stopped(spark):
    src = make_source(spark, sf_dir("sf0.001"), BASE, FEED[:4])
    columns = ["change_seq", "id", "customer_id", "location_id", "product_id", "category_id"]
    first = sorted(map(tuple, jobs.feed_stream_load(spark, src).select(*columns).collect()))
    assert [r[0] for r in first] == [13]
    jobs.feed_stream_upsert(spark, src)
    assert jobs.feed_dedupe_changes(spark, src).count() == 4
    _land(spark, FEED[4:], f"{src}/order_line_feed.parquet", "b2")
    for _ in range(2):
        loaded = sorted(map(tuple, jobs.feed_stream_load(spark, src).select(*columns).collect()))
        assert [r[0] for r in loaded] == [13, 14] and loaded[0] == first[0]
        assert not any(None in r for r in loaded)
        assert spark.table(f"{sales.NAMESPACE}.orders").count() == loaded[-1][1]
    assert _merged(jobs.feed_stream_upsert(spark, src).collect()) == [
        (1, "Ana Ray", 111.0), (3, "Cy Moe", 100.0), (100, "Dee Park", 100.0),
        (101, "Ana Ray", 100.0), (102, "Eve Stone", 100.0)]
    assert sorted(r[0] for r in jobs.feed_dedupe_changes(spark, src).select(
        "Change_Seq").collect()) == [9, 10, 11, 12, 13, 14, 15]


def test_merge_keeps_the_stored_number_of_buckets(spark):
    base = spark.createDataFrame(BASE, LINE_SCHEMA)
    path = tempfile.mkdtemp(prefix="martkit-merge-") + "/t"
    write_target(initial_target(base, "Row_ID", buckets=3), path, dynamic=False)
    merge_into_target(spark, path, spark.createDataFrame(FEED, FEED_SCHEMA), "Row_ID",
                      "Change_Seq", "Change_Type", [c for c in base.columns if c != "Row_ID"])
    assert [r[0] for r in _merged(live_rows(read_target(spark, path)).collect())] == [
        1, 3, 100, 101, 102]


def test_split_reports_its_row_counts(spark, caplog):
    lines = BASE + [line(4, "Di Fox", None), line(5, "Ed Orr", "Rasp")]
    src = make_source(spark, sf_dir("sf0.001"), lines)
    with caplog.at_level("INFO", logger="martkit"):
        sales.clean_and_split(spark, src)
    assert "rows: 5 raw, 4 clean, 3 main, 1 holdout" in caplog.text


def test_merge_joins_only_rows_that_may_have_changed(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="martkit-merge-") + "/table"
    base = spark.range(20_000).selectExpr("id AS k", "CAST(id AS string) AS v")
    write_target(initial_target(base, "k"), path, dynamic=False)
    joined = []

    def split(rows, keys, key):
        parts = split_by_keys(rows, keys, key)
        joined.append(parts[0].count())
        return parts

    monkeypatch.setattr(changes, "split_by_keys", split)
    news = spark.range(50).selectExpr("id * 1000 AS k", "id AS seq", "IF(id = 3, 'delete', 'update') "
                                      "AS kind", "'new' AS v")
    assert merge_into_target(spark, path, news, "k", "seq", "kind", ["v"]) == 50
    got = {r["k"]: r["v"] for r in live_rows(read_target(spark, path)).collect()}
    want = {i: str(i) for i in range(20_000)} | {i * 1000: "new" for i in range(50)}
    del want[3000]
    assert got == want
    assert joined and max(joined) < 2_000


def test_totals_look_up_only_rows_that_may_have_changed(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="martkit-changed-") + "/table"
    write_target(initial_target(spark.range(20_000).selectExpr("id AS k", "'old' AS v"), "k"), path,
                 dynamic=False)
    joined = []

    def split(rows, keys, key):
        parts = split_by_keys(rows, keys, key)
        joined.append(parts[0].count())
        return parts

    monkeypatch.setattr(changes, "split_by_keys", split)
    news = spark.createDataFrame([(5, 1, "update", "new"), (6, 2, "delete", None),
                                  (30_000, 3, "insert", "new")], "k bigint, seq bigint, kind string, "
                                 "v string")
    removed, added = changes.changed_rows(spark, path, news, "k", "seq", "kind", ["v"])
    assert sorted(tuple(r) for r in removed.collect()) == [(5, "old"), (6, "old")]
    assert sorted(tuple(r) for r in added.collect()) == [(5, "new"), (30_000, "new")]
    assert joined and max(joined) < 2_000
