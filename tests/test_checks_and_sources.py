"""Constraint checks find planted faults; text sources survive round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martkit.operators.reconcile import compare_names
from martkit.operators.validate import validate_tables
from martkit.plans.model import model_from_frame
from martkit.sources import csv_io
from martkit.sources.csv_io import read_csv, read_csv_first_n, with_file_order, write_csv

from .conftest import sf_dir


@pytest.fixture(scope="module")
def model(spark):
    return model_from_frame(spark.read.parquet(os.path.join(sf_dir("sf0.001"),
                                                            "model_columns.parquet")))


def _tables(spark, model, **override):
    rows = {
        "category": [(1, "Tools")], "subcategory": [(1, "Forge")], "market": [(1, "US")],
        "segment": [(1, "Retail")], "customer": [(1, "Ana", 1, 1)],
        "location": [(1, "Central", "Austin", "United States", "Texas")],
        "product": [(1, "Anvil", 1, 1)],
        "orders": [(1, None, None, "High", "Air", 0.0, 1.0, 2, 3.0, 4.0, 1, 1, 1, 1)],
    }
    rows.update(override)
    out = {}
    for t, spec in model.tables.items():
        data = rows[t]
        if t == "orders":
            import datetime
            d = datetime.date(2020, 1, 1)
            data = [tuple(d if v is None and i in (1, 2) else v for i, v in enumerate(r))
                    for r in data]
        schema = StructType([StructField(f.name, f.dataType, True) for f in spec.schema])
        out[t] = spark.createDataFrame(data, schema)
    return out


def _bad(findings):
    return {(c, t, col): n for c, t, col, n in findings if n}


def test_clean_tables_have_no_findings(spark, model):
    assert _bad(validate_tables(_tables(spark, model), model)) == {}


def test_planted_faults_are_found(spark, model):
    tables = _tables(spark, model,
                     customer=[(1, "Ana", 1, 1), (2, "Ana", 1, 1), (3, "Bo", 7, None)],
                     market=[(1, "US"), (2, "M" * 31)],
                     segment=[(1, None)])
    found = _bad(validate_tables(tables, model))
    assert found[("unique", "customer", "customer_name")] == 1
    assert found[("max_length", "market", "market_value")] == 1
    assert found[("not_null", "segment", "segment_type")] == 1
    assert found[("foreign_key", "customer", "market_id")] == 1
    assert ("foreign_key", "customer", "segment_id") not in found


def test_name_comparison_reports_missing_and_extra(spark):
    exp = spark.createDataFrame([("a",), ("b",)], "column_name string")
    act = spark.createDataFrame([("b",), ("c",)], "column_name string")
    got = dict(tuple(r) for r in compare_names(exp, act, ["column_name"]).collect())
    assert got == {"a": "missing", "b": "ok", "c": "extra"}


# Made-up text values: commas, doubled quotes, outer spaces, accents, a line break, tokens.
TRICKY = [(1, 'Bolt, 3" steel', "  padded  ", 1.5), (2, "Šarić", " ", 0.1),
          (3, "N/A", "", None), (4, "line\nbreak", "null", -2.25), (5, "NA", "Null", 1e-05)]


def test_csv_round_trip_keeps_values(spark):
    df = spark.createDataFrame(TRICKY, "id bigint, a string, b string, x double")
    path = tempfile.mkdtemp(prefix="martkit-csv-") + "/out"
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema, multi_line=True, tokens=())
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        (i, a, b if b != "" else None, x) for i, a, b, x in TRICKY)


def test_csv_tokens_become_null_and_columns_match_by_name(spark):
    df = spark.createDataFrame(TRICKY, "id bigint, a string, b string, x double")
    path = tempfile.mkdtemp(prefix="martkit-csv-") + "/out"
    write_csv(df.select("x", "b", "a", "id"), path)
    back = read_csv(spark, path, schema=df.schema, multi_line=True)
    got = {r["id"]: (r["a"], r["b"]) for r in back.collect()}
    assert got[2] == ("Šarić", " ")
    assert got[3] == (None, None)
    assert got[4] == ("line\nbreak", None)
    assert got[5] == (None, "Null")


def test_csv_line_with_extra_field_fails(spark):
    """Also if only some columns are read."""
    folder = tempfile.mkdtemp(prefix="martkit-csv-")
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write("id,a\n1,x\n2,y,z\n")
    with pytest.raises(Exception):
        read_csv(spark, folder, schema=spark.createDataFrame([], "id bigint, a string").schema
                 ).collect()


def test_file_order_and_first_n(spark):
    df = spark.range(1, 3001).select(F.col("id").alias("Row_ID"),
                                     F.concat(F.lit("r"), F.col("id")).alias("v"))
    path = tempfile.mkdtemp(prefix="martkit-csv-") + "/out"
    write_csv(df.orderBy("Row_ID"), path, single_file=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        numbered = with_file_order(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["row_key"], int(r["Row_ID"])) for r in numbered) == [
        (i, i) for i in range(1, 3001)]
    first = read_csv_first_n(spark, path, 2000, df.schema).collect()
    assert sorted(r["Row_ID"] for r in first) == list(range(1, 2001))


def test_sorted_export_keeps_its_order_over_many_files(spark, monkeypatch):
    """One task reads a whole file, so a large export has many."""
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 100)
    df = spark.range(1, 1001).select(F.col("id").alias("Row_ID"))
    path = tempfile.mkdtemp(prefix="martkit-csv-") + "/out"
    write_csv(df.orderBy("Row_ID"), path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) >= 10
    numbered = with_file_order(spark, path).collect()
    assert sorted((r["row_key"], int(r["Row_ID"])) for r in numbered) == [
        (i, i) for i in range(1, 1001)]
    first = read_csv_first_n(spark, path, 250, df.schema).collect()
    assert sorted(r["Row_ID"] for r in first) == list(range(1, 251))


def test_jdbc_declares_string_bounds(model):
    from martkit.sources.jdbc import column_types

    assert column_types(model, "market") == "market_value VARCHAR(30)"
    assert column_types(model, "location") == (
        "region_name VARCHAR(45), city VARCHAR(60), country VARCHAR(60), state VARCHAR(60)")
