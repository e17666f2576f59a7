"""Comparing tables that share no row id."""

from __future__ import annotations

from collections import Counter

from martkit.operators.reconcile import differing_by_content
from martkit.plans import sales
from tests.conftest import sf_dir


def test_a_missing_row_disturbs_only_its_key(spark):
    columns = "day string, name string, sales double, city string"
    left = spark.createDataFrame([("d1", "Ana", 1.0, "X"), ("d1", "Ana", 2.0, "Y"),
                                  ("d1", "Bo", 5.0, "X"), ("d2", "Bo", 5.0, "X")], columns)
    right = spark.createDataFrame([("d1", "Ana", 1.0, "X"), ("d1", "Bo", 5.0, "Z"),
                                   ("d2", "Bo", 5.0, "X"), ("d3", "Cy", 5.0, "X")], columns)
    got = differing_by_content(left, right, ["day", "name"], ["sales", "city"])
    assert sorted(map(tuple, got.collect())) == [
        ("d1", "Ana", 2, "left only", None, None), ("d1", "Bo", 1, "city", "X", "Z"),
        ("d3", "Cy", 1, "right only", None, None)]


def test_findings_equal_those_by_row_id(spark):
    folder = sf_dir("sf0.001")
    count = lambda df: Counter(r[0] for r in df.select("column_name").collect())
    found = count(sales.reconcile_by_content(spark, folder))
    assert found == count(sales.reconcile_values(spark, folder))
    assert set(found) <= {"Market", "Segment", "Sub_Category"}
