"""Jobs over a few made-up order lines and changes, with the answers written out.

Of the five complete lines, line 3 is held out, so the model is loaded from 1, 2, 4 and 5.
"""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from martkit.plans import extract, feed, reports, sales, storage
from martkit.sources.csv_io import read_csv, write_csv
from martkit.streaming import jobs as stream_jobs

from .conftest import sf_dir
from .helpers import line, make_source
from .test_golden_model import GOLDEN

AT = datetime.datetime(2025, 1, 1, 5)
# Invented changes: one is delivered twice; a name and a city are missing.
CHANGES = [
    (1, 1, AT, "insert", *line(20, "Ana Ray", "Anvil", country="United States")),
    (1, 1, AT, "insert", *line(20, "Ana Ray", "Anvil", country="United States")),
    (2, 1, AT, "insert", *line(21, "Eve Stone", "Saw", market="EU", segment="Trade", city=None)),
    (3, 2, AT, "update", *line(1, "Ivo Šarić", "Anvil", region="South", city="Split",
                               country="Croatia", state="Dalmatia")),
    (4, 2, AT, "delete", 2, *[None] * 21),
    (5, 2, AT, "update", *line(2, None, "Anvil")),
]


@pytest.fixture(scope="module")
def source(spark):
    return make_source(spark, sf_dir("sf0.001"), GOLDEN, CHANGES)


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_profiles(spark, source):
    counts = extract.profile_value_counts(spark, source)
    assert _rows(counts.where("column_name = 'Customer_Name'"), "rank", "value", "n") == [
        (1, "Ana Ray", 3), (2, "Bo Lind", 3), (3, "ANA RAY", 1), (4, "Ivo Šarić", 1)]
    schema = _rows(extract.profile_schema(spark, source), "position", "column_name", "data_type")
    assert len(schema) == 22 and {(1, "Row_ID", "bigint"), (16, "Sales", "double")} <= set(schema)
    profile = extract.profile_extract(spark, source).where("column_name IN ('City', 'Market')")
    assert _rows(profile, "column_name", "n_rows", "n_missing", "n_distinct") == [
        ("City", 8, 1, 4), ("Market", 8, 1, 2)]


def test_projection_and_spellings(spark, source):
    renamed = extract.project_columns(spark, source).where("Row_ID = 4")
    assert _rows(renamed, "Row_ID", "customer_name", "city") == [(4, "Ivo Šarić", "Split")]
    assert _rows(extract.name_variant_report(spark, source), "folded", "n_spellings", "n_rows",
                 "spellings") == [("ana ray", 2, 4, ["ANA RAY", "Ana Ray"])]
    assert _rows(reports.build_customer_dim_folded(spark, source), "id", "customer_name") == [
        (1, "Ana Ray"), (2, "Ivo Šarić")]


def test_lookups_of_changes(spark, source):
    assert _rows(feed.lookup_foreign_key(spark, source), "Change_Seq", "customer_id") == [
        (1, 1), (2, None), (3, 2), (5, None)]
    assert _rows(feed.lookup_composite_key(spark, source), "Change_Seq", "location_id") == [
        (1, 1), (2, None), (3, 2), (5, None)]
    assert _rows(feed.insert_if_absent(spark, source), "id", "customer_name", "market_id",
                 "segment_id") == [(1, "Ana Ray", 1, 1), (2, "Ivo Šarić", 2, 2),
                                   (3, "ANA RAY", 2, 1), (4, "Eve Stone", 2, 2)]


def test_stream_counts(spark, source):
    assert _rows(stream_jobs.feed_batch_counts(spark, source), "Batch_ID", "Change_Type",
                 "n_delivered", "n_changes") == [
        (1, "insert", 3, 2), (2, "delete", 1, 1), (2, "update", 2, 2)]
    profile = stream_jobs.feed_stream_profile(spark, source).where("n_missing > 0")
    assert _rows(profile, "column_name", "n_changes", "n_missing") == [
        ("City", 4, 1), ("Customer_Name", 4, 1)]


def test_stored_model(spark, source):
    assert _rows(sales.reconcile_shape(spark, source), "*") == [(4, 4, 19, 19, True)]
    assert _rows(sales.reconcile_values(spark, source), "*") == [
        (4, "Sub_Category", "Decor", "Forge")]
    stored = storage.catalog_reflect_job(spark, source)
    assert stored.count() == 35
    assert _rows(stored.where("table_name = 'market'"), "position", "column_name") == [
        (1, "id"), (2, "market_value")]
    facts = sales.build_order_facts(spark, source)
    assert _rows(storage.table_round_trip(spark, source), *facts.columns) == _rows(facts, "*")
    main = sales.main_part(spark, source)
    assert _rows(storage.csv_round_trip(spark, source), *main.columns) == _rows(main, "*")
    assert [r[0] for r in _rows(main, "Row_ID")] == [1, 2, 4, 5]


def test_a_load_leaves_earlier_results_readable(spark, source):
    earlier = sales.rebuild_wide_table(spark, source)
    before = _rows(earlier, "*")
    sales.refresh_model(spark, source)
    assert _rows(earlier, "*") == before


def test_refresh_from_delimited_text(spark, source):
    text = make_source(spark, sf_dir("sf0.001"), [])
    folder = f"{text}/from-text"
    for name in ("country_aliases", "model_columns"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    write_csv(sales.raw_lines(spark, source), f"{folder}/order_lines.csv")
    expected = _rows(sales.refresh_model(spark, source), "*")
    assert _rows(sales.refresh_model(spark, folder), "*") == expected
    assert sales.rebuild_wide_table(spark, folder).count() == 4


def test_types_are_inferred_from_all_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "typed.csv")
    with open(path, "w") as out:
        out.write("i,x,b,t,none,id,big\n1,2,true,2020-01-02,NA,1234567890123456789,1\n"
                  "-7,1e3,False,5,,+007,99999999999999999999\n"
                  "NA,.5,,\"x\ny\",NULL, 12 ,-2\n")
    df = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "bigint", "double", "boolean", "string", "double", "bigint", "string"]
    assert sorted(map(tuple, df.collect()), key=str) == [
        (-7, 1000.0, False, "5", None, 7, "99999999999999999999"),
        (1, 2.0, True, "2020-01-02", None, 1234567890123456789, "1"),
        (None, 0.5, None, "x\ny", None, 12, "-2")]
