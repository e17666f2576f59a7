"""Eight made-up order lines taken through cleaning, normalisation, load and verify."""

from __future__ import annotations

import pytest

from martkit.plans import sales
from martkit.plans.clean import clean_rows
from martkit.plans.normalize import build_model
from martkit.session import read_table

from .conftest import sf_dir
from .helpers import line, make_source

# Invented rows: two identical lines, a customer in two markets, a product in two
# categories, a fractional quantity, a missing city, an 'NA' market and a missing note.
GOLDEN = [
    line(1, "Ana Ray", "Anvil"),
    line(2, "Ana Ray", "Anvil", country="United States"),
    line(3, "Ana Ray", 'Bolt, 3" steel', order_date="2020-02-01", ship_date="2020-02-03",
         city="Leeds", state="England", country="UK", region="North", market="EU",
         segment="Trade", sub_category="Fixings", priority="Low", ship_mode="Rail",
         discount=0.1, profit=-2.25, quantity=5.0, sales=20.0, shipping=1.5),
    line(4, "Ivo Šarić", "Anvil", order_date="2020-03-01", ship_date="2020-03-02",
         city="Split", state="Dalmatia", country="Croatia", region="South", market="EU",
         segment="Trade", category="Garden", sub_category="Decor", priority="Low",
         ship_mode="Sea", discount=0.2, profit=3.0, quantity=2.7, sales=55.0, shipping=2.0),
    line(5, "ANA RAY", "Clamp", order_date="2020-04-01", ship_date="2020-03-30",
         city="Split", state="Dalmatia", country="Croatia", region="South", market="EU",
         sub_category="Fixings", profit=1.0, quantity=1.0, sales=9.0, shipping=0.5),
    line(6, "Bo Lind", "Clamp", city="", order_date="2020-05-01", ship_date="2020-05-02"),
    line(7, "Bo Lind", "Clamp", market="NA", city="Ottawa", country="Canada"),
    line(8, "Bo Lind", "Clamp", note=None),
]


@pytest.fixture(scope="module")
def golden_dir(spark):
    return make_source(spark, sf_dir("sf0.001"), GOLDEN)


def test_cleaning_keeps_complete_rows(spark, golden_dir):
    raw = read_table(spark, golden_dir, "order_lines")
    rows = clean_rows(raw, read_table(spark, golden_dir, "country_aliases")).orderBy("Row_ID")
    got = rows.select("Row_ID", "Country", "Quantity").collect()
    assert [tuple(r) for r in got] == [(1, "United States", 2), (2, "United States", 2),
                                       (3, "United Kingdom", 5), (4, "Croatia", 2),
                                       (5, "Croatia", 1)]


def test_split_holds_out_one_of_five(spark, golden_dir):
    parts = sales.clean_and_split(spark, golden_dir)
    assert parts.count() == 5
    assert parts.where("in_holdout").count() == 1


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_normalised_tables(spark, golden_dir):
    raw = read_table(spark, golden_dir, "order_lines")
    wide = clean_rows(raw, read_table(spark, golden_dir, "country_aliases"))
    model = sales.model_spec(spark, golden_dir)
    t = build_model(wide, model)
    assert _rows(t["category"], ["id", "category_name"]) == [(1, "Tools"), (2, "Garden")]
    assert _rows(t["subcategory"], ["id", "sub_category_name"]) == [
        (1, "Forge"), (2, "Fixings"), (3, "Decor")]
    assert _rows(t["market"], ["id", "market_value"]) == [(1, "US"), (2, "EU")]
    assert _rows(t["segment"], ["id", "segment_type"]) == [(1, "Retail"), (2, "Trade")]
    assert _rows(t["customer"], ["id", "customer_name", "market_id", "segment_id"]) == [
        (1, "Ana Ray", 1, 1), (2, "Ivo Šarić", 2, 2), (3, "ANA RAY", 2, 1)]
    assert _rows(t["location"], ["id", "region_name", "city", "country", "state"]) == [
        (1, "Central", "Austin", "United States", "Texas"),
        (2, "North", "Leeds", "United Kingdom", "England"),
        (3, "South", "Split", "Croatia", "Dalmatia")]
    assert _rows(t["product"], ["id", "product_name", "category_id", "subCategory_id"]) == [
        (1, "Anvil", 1, 1), (2, 'Bolt, 3" steel', 1, 2), (3, "Clamp", 1, 2)]
    assert _rows(t["orders"], ["id", "quantity", "category_id", "customer_id", "product_id",
                               "location_id"]) == [
        (1, 2, 1, 1, 1, 1), (2, 2, 1, 1, 1, 1), (3, 5, 1, 1, 2, 2), (4, 2, 2, 2, 1, 3),
        (5, 1, 1, 3, 3, 3)]


def test_ids_do_not_depend_on_partitioning(spark, golden_dir):
    raw = read_table(spark, golden_dir, "order_lines")
    aliases = read_table(spark, golden_dir, "country_aliases")
    model = sales.model_spec(spark, golden_dir)
    one = build_model(clean_rows(raw.coalesce(1), aliases), model)
    many = build_model(clean_rows(raw.repartition(7), aliases), model)
    for name in model.tables:
        assert _rows(one[name], one[name].columns) == _rows(many[name], many[name].columns)


def test_load_then_verify_finds_first_row_losses(spark, golden_dir):
    sales.clear_cache()
    found = {(r["check"], r["subject"]): r["n_findings"]
             for r in sales.verify_load(spark, golden_dir).collect()}
    assert all(n == 0 for (check, _), n in found.items() if check in ("schema", "shape"))
    # Line 4 gets the sub-category of its product's first line; line 3 is held out.
    assert {c: n for (check, c), n in found.items() if check == "values" and n} == {
        "Sub_Category": 1}
    counts = dict(sales.load_snowflake(spark, golden_dir).collect())
    main_rows = sales.main_part(spark, golden_dir).count()
    assert counts["orders"] == main_rows == 4


def test_load_twice_gives_identical_tables(spark, golden_dir):
    sales.clear_cache()
    sales.prepare_load(spark, golden_dir)
    first = {t: _rows(spark.table(f"{sales.NAMESPACE}.{t}"), spark.table(
        f"{sales.NAMESPACE}.{t}").columns) for t in ["customer", "orders"]}
    sales.clear_cache()
    sales.prepare_load(spark, golden_dir)
    second = {t: _rows(spark.table(f"{sales.NAMESPACE}.{t}"), spark.table(
        f"{sales.NAMESPACE}.{t}").columns) for t in ["customer", "orders"]}
    assert first == second


def test_reconcile_lists_first_row_losses(spark, golden_dir):
    wide = clean_rows(read_table(spark, golden_dir, "order_lines"),
                      read_table(spark, golden_dir, "country_aliases"))
    from martkit.operators.reconcile import differing_cells, rebuild_wide
    from martkit.operators.ordering import dense_ids

    model = sales.model_spec(spark, golden_dir)
    t = build_model(wide, model)
    right = rebuild_wide(t, model, "orders")
    left = dense_ids(wide.select("Row_ID", *model.source_columns()), ["Row_ID"], "_rank")
    diffs = differing_cells(left, right, "_rank", "id", model.source_columns(), "Row_ID")
    got = sorted((r["Row_ID"], r["column_name"], r["left_value"], r["right_value"])
                 for r in diffs.collect())
    assert got == [(3, "Market", "EU", "US"), (3, "Segment", "Trade", "Retail"),
                   (4, "Sub_Category", "Decor", "Forge")]


def test_refresh_twice_returns_identical_rows(spark, golden_dir):
    first = sorted(tuple(r) for r in sales.refresh_model(spark, golden_dir).collect())
    second = sorted(tuple(r) for r in sales.refresh_model(spark, golden_dir).collect())
    assert first == second
    assert {(c, s) for c, s, n in first if c in ("schema", "shape") and n} == set()
