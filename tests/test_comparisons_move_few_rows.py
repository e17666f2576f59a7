"""Comparisons join only the columns or keys that differ."""

from __future__ import annotations

from martkit.operators.reconcile import (_paired_by_rank, columns_to_join, count_differences,
                                         differing_by_content)


def test_only_columns_that_differ_are_joined(spark):
    schema = "id bigint, a string, b double, c string"
    left = spark.createDataFrame([(1, "x", 1.0, "p"), (2, None, float("nan"), "q")], schema)
    right = spark.createDataFrame([(1, "x", 1.0, "p"), (2, None, float("nan"), "r")], schema)
    assert columns_to_join(left, right, "id", "id", ["a", "b", "c"]) == (True, ["c"], 2, 2)
    assert count_differences(left, right, "id", "id", ["a", "b", "c"]) == (
        2, 2, 0, {"a": 0, "b": 0, "c": 1})


def test_content_is_compared_for_keys_that_differ(spark):
    schema = "k string, n int, v string"
    left = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("b", 1, "x"), ("c", 1, "x")], schema)
    right = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("b", 1, "y"), ("a", 2, "x")], schema)
    found = differing_by_content(left, right, ["k"], ["n", "v"]).collect()
    assert sorted((r["k"], r["pair_no"], r["column_name"]) for r in found) == [
        ("a", 3, "right only"), ("b", 1, "v"), ("c", 1, "left only")]


def test_rows_are_ranked_and_paired_where_their_keys_meet(spark):
    schema = "k string, n int"
    left = spark.createDataFrame([("a", 2), ("a", 1), (None, 5)], schema)
    right = spark.createDataFrame([("a", 1), (None, 5), ("b", 3)], schema)
    pairs = _paired_by_rank(left, right, ["k"], ["n"])
    found = {tuple(r) for r in pairs.select("k", "pair_no", "l__n", "r__n").collect()}
    assert found == {("a", 1, 1, 1), ("a", 2, 2, None), (None, 1, 5, None), (None, 1, None, 5),
                     ("b", 1, None, 3)}
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1
