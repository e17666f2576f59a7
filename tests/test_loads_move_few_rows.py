"""Loading numbers stored rows where they are, and sends only keys to large dimensions."""

from __future__ import annotations

import gzip
import os
import re

import pytest

from martkit.operators.joins import join_dimension
from martkit.operators.ordering import ids_by_key
from martkit.operators.reconcile import rebuild_wide
from martkit.operators.validate import _orphan_findings
from martkit.plans.clean import write_split, write_text_parts
from martkit.plans.feed import with_foreign_keys
from martkit.plans.model import model_from_frame
from martkit.plans.normalize import build_facts, build_model
from tests.conftest import sf_dir
from tests.helpers import ALIASES, LINE_SCHEMA, line


def _moves(df) -> bool:
    """Whether the plan sends rows by key to other tasks."""
    return "hashpartitioning" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("most_bitmaps", [16_384, 0])
def test_ids_follow_the_order_of_keys(spark, most_bitmaps):
    keys = [7, -3, 32_767, 32_768, 5_000_000_001, 65_537, 8]
    rows = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(3)
    numbered = ids_by_key(rows, "k", most_bitmaps=most_bitmaps)
    assert {r["k"]: r["id"] for r in numbered.collect()} == {
        k: i + 1 for i, k in enumerate(sorted(keys))}


def test_stored_rows_are_numbered_without_moving_them(spark, scratch_dir):
    path = os.path.join(scratch_dir, "numbered")
    spark.range(1, 1000).write.parquet(path)
    assert not _moves(ids_by_key(spark.read.parquet(path), "id", "n"))


def test_repeated_keys_get_ids_of_their_own(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,)], "k bigint")
    assert sorted(r["id"] for r in ids_by_key(rows, "k").collect()) == [1, 2, 3]


def test_large_dimension_finds_the_same_by_thin_rows(spark):
    rows = spark.createDataFrame([(1, "a", 1.5), (2, "b", 2.5), (3, None, 3.5), (4, "a", 4.5),
                                  (5, "z", 5.5)], "n bigint, name string, value double")
    dim = spark.createDataFrame([(10, "a"), (20, "b")], "id bigint, key string")
    found = join_dimension(rows, dim, [("name", "key")], {"dim_id": "id"}, max_broadcast_rows=0,
                           keys_from=rows, row_key="n")
    assert found.columns == ["n", "name", "value", "dim_id"]
    assert {r["n"]: r["dim_id"] for r in found.collect()} == {1: 10, 2: 20, 3: None, 4: 10, 5: None}


def _fact_plan(spark, model_dir, most_rows):
    model = model_from_frame(spark.read.parquet(os.path.join(model_dir, "model_columns.parquet")))
    lines = [line(n, f"Customer {n % 5}", f"Saw {n % 4}") for n in range(1, 21)]
    wide = spark.createDataFrame(lines, LINE_SCHEMA)
    dims = build_model(wide, model)
    facts = build_facts(wide, model, "orders", dims, max_broadcast_rows=most_rows)
    expected = dims["orders"].collect()
    assert sorted(facts.collect()) == sorted(expected)
    return facts._jdf.queryExecution().optimizedPlan().toString()


def test_facts_meet_a_single_large_dimension_directly(spark):
    # Five customers are large here, four products are not; then both are.
    assert "_row#" not in _fact_plan(spark, sf_dir("sf0.001"), 4)
    assert "_row#" in _fact_plan(spark, sf_dir("sf0.001"), 3)


@pytest.fixture(scope="module")
def many_customers(spark):
    """Lines, a model and its tables, with 250,000 customers more than the lines have."""
    model = model_from_frame(spark.read.parquet(sf_dir("sf0.001") + "/model_columns.parquet"))
    wide = spark.createDataFrame([line(n, f"Customer {n % 5}", "Saw") for n in range(1, 21)], LINE_SCHEMA)
    tables = build_model(wide, model)
    others = spark.range(100, 250_100).selectExpr("id", "concat('Other ', id) AS customer_name",
                                                  "1L AS market_id", "1L AS segment_id")
    tables["customer"] = tables["customer"].unionByName(others)
    return wide, model, tables


def _assert_no_join_moves_rows(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    joins = [x for x in plan.splitlines() if re.search(r"\bJoin \w+,", x)]
    assert joins and all("strategy=broadcast" in x for x in joins)


def test_facts_stay_where_they_are_for_many_customers(many_customers):
    wide, model, tables = many_customers
    facts = build_facts(wide, model, "orders", tables)
    _assert_no_join_moves_rows(facts)
    assert facts.where("customer_id IS NOT NULL").count() == 20


def test_rebuilt_rows_stay_where_they_are_for_many_customers(many_customers):
    _, model, tables = many_customers
    rebuilt = rebuild_wide(tables, model, "orders")
    _assert_no_join_moves_rows(rebuilt)
    assert rebuilt.select("Customer_Name").distinct().count() == 5


def test_foreign_keys_are_checked_without_moving_facts(many_customers):
    _, model, tables = many_customers
    found = _orphan_findings(tables["orders"], model.tables["orders"], "orders", tables, model)
    _assert_no_join_moves_rows(found)
    assert {r["n_findings"] for r in found.collect()} == {0}


def test_appended_lines_find_many_customers_where_they_are(many_customers):
    wide, model, tables = many_customers
    found = with_foreign_keys(wide, model, tables)
    _assert_no_join_moves_rows(found)
    assert found.where("customer_id IS NOT NULL").count() == 20


def test_split_stores_only_the_lines_and_compressed_text(spark, scratch_dir):
    lines = [line(n, "Ann", "Saw") for n in range(1, 11)]
    raw = spark.createDataFrame(lines, LINE_SCHEMA).coalesce(1)
    aliases = spark.createDataFrame(ALIASES, "Alias string, Canonical string")
    split = write_split(spark, raw, aliases, os.path.join(scratch_dir, "thin_split"))
    assert spark.read.parquet(split.parts_path).columns == raw.columns
    write_text_parts(spark, split, raw.columns)
    file, = [f for f in os.listdir(split.holdout_csv) if f.endswith(".csv.gz")]
    with gzip.open(os.path.join(split.holdout_csv, file), "rt") as text:
        assert text.readline().startswith("Row_ID,Order_ID") and len(text.readlines()) == 2
