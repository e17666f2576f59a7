"""Erasing a customer from stored files, and comparing tables range by range."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martkit.operators import range_digests
from martkit.operators.key_filter import split_by_keys
from martkit.operators.reconcile import differing_cells, rebuild_wide
from martkit.plans import compare, erasure, sales
from martkit.plans.clean import read_main, read_parts, write_split, write_text_parts
from martkit.plans.load import ranked_main, table_folders, write_load
from martkit.session import cut_lineage, read_table
from martkit.sources.run_folder import RunFolder
from martkit.sources.snapshots import latest_snapshot, publish, read_snapshot_table

from .conftest import sf_dir
from .helpers import line, make_source

# Made-up customer and notes. "Ray Annis" only resembles the name.
NAMES = ["Ana Ray", "ana ray ", "Ray Annis", "ANA RAY", "Ana Ray", "Bo Lind", "Cy Moor", "Ana Ray"]


def _findings(spark, own, model, main):
    seen = latest_snapshot(spark, own.path)
    tables = {t: read_snapshot_table(spark, seen, t, model.tables[t].schema) for t in model.tables}
    wide = rebuild_wide(tables, model, model.fact_tables()[0])
    columns = model.source_columns()
    found = differing_cells(ranked_main(main.select("Row_ID", *columns)), wide, "_rank", "id",
                            columns, "Row_ID")
    return sorted(tuple(r) for r in found.select("Row_ID", "column_name").collect())


def test_no_stored_file_keeps_the_name(spark, scratch_dir):
    lines = [line(i, n, "Anvil", market="EU" if i == 5 else "US", note=f"call {n}")
             for i, n in enumerate(NAMES, 1)]
    src = make_source(spark, sf_dir("sf0.001"), lines)
    own = RunFolder(spark, f"{scratch_dir}/erased")
    raw, model = sales.raw_lines(spark, src), sales.model_spec(spark, src)
    split = write_split(spark, raw, read_table(spark, src, sales.ALIASES), own.path)
    write_text_parts(spark, split, raw.columns)
    main = read_main(spark, split, raw.columns)
    publish(spark, own.path, table_folders(model, write_load(spark, main, model, own.path)))
    before = _findings(spark, own, model, main)
    flags = {r[0]: r[1] for r in read_parts(spark, split, raw.columns)
             .select("Row_ID", "in_holdout").collect()}

    erased, report = erasure.erase_stored(spark, own, split, model, raw.columns, "ANA ray")
    new = {"ANA RAY": "erased 1", "Ana Ray": "erased 2", "ana ray ": "erased 3"}
    rows = read_parts(spark, erased, raw.columns).collect()
    assert {(r["Row_ID"], r["Customer_Name"], r["Order_Note"], r["in_holdout"]) for r in rows} == {
        (i, new.get(n, n), "erased" if n in new else f"call {n}", flags[i])
        for i, n in enumerate(NAMES, 1)}
    assert _findings(spark, own, model, read_main(spark, erased, raw.columns)) == before
    want = {}
    for i, n in enumerate(NAMES, 1):
        if n in new:
            place = ("holdout" if flags[i] else "main", new[n])
            want[place] = want.get(place, 0) + 1
            if not flags[i]:
                want["customer", new[n]] = 1
    assert {(r[0], r[1]): r[2] for r in report.collect()} == want

    n_files = 0
    for folder, _, files in os.walk(own.path):
        for name in files:
            path = os.path.join(folder, name)
            if name.endswith(".parquet"):
                held = spark.read.parquet(path)
                texts = [f.name for f in held.schema.fields if f.dataType.simpleString() == "string"]
                text = " ".join(str(tuple(r)) for r in held.select(*texts).collect())
            else:
                text = open(path, encoding="latin-1").read()
            n_files += 1
            assert "ana ray" not in text.lower(), path
    assert n_files > 10


def test_a_run_removes_only_its_own_files(spark, scratch_dir):
    own = RunFolder(spark, f"{scratch_dir}/own")
    spark.range(3).write.parquet(f"{own.path}/a/b")
    for name in ("", "..", "a/../..", "a//b", "/a"):
        with pytest.raises(ValueError):
            own.remove(name)
    with pytest.raises(ValueError):
        own.name_of(f"{scratch_dir}/own")
    own.remove(own.name_of(f"{own.path}/a/b"))
    assert os.listdir(f"{own.path}/a") == []


@pytest.mark.parametrize("listed", [200, 1])
def test_only_ranges_that_differ_are_joined(spark, monkeypatch, listed):
    monkeypatch.setattr(range_digests, "LISTED_RANGES", listed)
    old = spark.range(-5, 95).select(F.col("id").alias("Row_ID"), F.lit("x").alias("a"),
                                     F.when(F.col("id") % 3 > 0, F.col("id") * 0.5).alias("b"))
    assert compare.changes_by_range(old, old.repartition(3), width=10).count() == 0
    new = (old.where("Row_ID <> 31").withColumn("a", F.when(F.col("Row_ID") != -2, F.col("a")))
           .unionByName(spark.createDataFrame([(200, "x", None)], old.schema)))
    digests = [range_digests.range_digests(df, "Row_ID", ["a", "b"], 10) for df in (old, new)]
    ranges = range_digests.differing_ranges(*digests)
    assert sorted(r[0] for r in ranges.collect()) == [-1, 3, 20]
    assert range_digests.rows_in_ranges(old, "Row_ID", ranges, 10).count() == 15
    found = compare.changes_by_range(old, new, width=10)
    assert sorted(tuple(r)[:2] for r in found.collect()) == [
        (-2, "update"), (31, "delete"), (200, "insert")]
    assert compare.changes_by_range(old.limit(0), old.limit(0)).count() == 0


def test_only_rows_that_may_have_a_key_are_set_apart(spark):
    rows = spark.range(10_000).selectExpr("IF(id = 0, NULL, id) AS id", "id AS v")
    keys = spark.createDataFrame([(5,), (77,), (None,), (123_456,)], "id int")
    near, rest = split_by_keys(rows, keys, "id")
    found = {r["v"] for r in near.collect()}
    assert {0, 5, 77} <= found and len(found) < 1_000
    assert sorted([r["v"] for r in rest.collect()] + list(found)) == list(range(10_000))
    assert split_by_keys(rows, keys.limit(0), "id")[0].count() == 0


def test_changes_join_only_rows_of_keys_that_differ(spark, monkeypatch):
    """Repeated and missing keys are compared like others."""
    old = spark.range(5_000).selectExpr("id AS Row_ID", "CAST(id AS double) AS v").union(
        spark.sql("SELECT 7L, 7.5D UNION ALL SELECT NULL, 1D"))
    new = old.selectExpr("Row_ID", "IF(Row_ID = 9, double('NaN'), v) AS v").where(
        "Row_ID IS NULL OR Row_ID <> 11")
    joined = []

    def split(rows, keys, key):
        parts = split_by_keys(rows, keys, key)
        joined.append(parts[0].count())
        return parts

    monkeypatch.setattr(compare, "split_by_keys", split)
    found = [(r["Row_ID"], r["Change_Type"]) for r in compare.changes_between(old, new).collect()]
    assert sorted(found, key=str) == [(11, "delete"), (7, "update"), (7, "update"), (9, "update"),
                                      (None, "delete"), (None, "insert")]
    assert len(joined) == 2 and max(joined) < 1_000


def test_many_ranges_are_found_without_moving_rows(spark):
    ranges = cut_lineage(spark.range(0, 600, 2).select(F.col("id").alias("key_range")))
    rows = spark.range(6_000).withColumnRenamed("id", "k")
    found = range_digests.rows_in_ranges(rows, "k", ranges, width=10)
    assert sorted(r[0] for r in found.collect()) == [k for k in range(6_000) if k // 10 % 2 == 0]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
