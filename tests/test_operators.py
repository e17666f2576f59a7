"""Operators on small rows built in the tests, checked against brute-force answers."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from martkit.functions.scalars import parse_timestamp, to_whole_int, truncate_text
from martkit.functions.text import double_to_text, fold_case_accents, trim_fold
from martkit.operators.components import shared_key_components
from martkit.operators.joins import join_dimension
from martkit.operators.ordering import dense_ids, exact_sample_flag, first_seen, sample_round
from martkit.operators.profile import (approx_distinct_counts, approx_quantiles, heavy_hitters,
                                       value_counts)
from martkit.operators.reconcile import numbers_match


def test_truncate_counts_code_points(spark):
    df = spark.createDataFrame([("a😀čb",), (None,)], "s string")
    assert [r[0] for r in df.select(truncate_text("s", 3)).collect()] == ["a😀č", None]


def test_whole_numbers_truncate_toward_zero(spark):
    df = spark.createDataFrame([("2.7",), ("-2.7",), ("2.0",), (None,), ("NaN",)], "s string")
    assert [r[0] for r in df.select(to_whole_int("s")).collect()] == [2, -2, 2, None, None]


def test_bad_date_text_fails(spark):
    good = spark.createDataFrame([("2020-01-02",), ("2020-01-02 00:00:00.000",), (None,)], "s string")
    assert good.select(parse_timestamp("s")).count() == 3
    bad = spark.createDataFrame([("junk",)], "s string")
    with pytest.raises(Exception):
        bad.select(parse_timestamp("s")).collect()


@pytest.mark.parametrize("frac,sizes,expected", [
    (0.2, [2, 3, 7, 8, 12, 13], [0, 1, 1, 2, 2, 3]),
    (0.5, [1, 3, 5, 7], [0, 2, 2, 4]),
])
def test_sample_sizes_round_half_even(frac, sizes, expected):
    assert [sample_round(frac, n) for n in sizes] == expected


def _brute_sample(ids, frac, seed):
    k = sample_round(frac, len(ids))
    order = sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))
    return set(order[:k])


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_exact_sample_matches_brute_force(spark, parts):
    ids = random.Random(5).sample(range(1, 10_000_000), 997)
    df = spark.createDataFrame([(i,) for i in ids], "Row_ID bigint").repartition(parts)
    flagged, n, k = exact_sample_flag(df, "Row_ID", 0.2, 1, "s")
    got = {r[0] for r in flagged.where("s").select("Row_ID").collect()}
    assert n == 997 and k == 199 and got == _brute_sample(ids, 0.2, 1)


@pytest.mark.parametrize("parts", [1, 4])
def test_dense_ids_match_global_ranking(spark, parts):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", "z"]), rnd.randint(-50, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, k int").repartition(parts)
    got = {r["k"]: r["id"] for r in dense_ids(df, ["v", "k"], "id", start=0).collect()}
    expected = {k: pos for pos, (_, _, k) in enumerate(sorted(rows, key=lambda r: (r[1], r[2])))}
    assert got == expected
    grouped = {r["k"]: r["gid"] for r in
               dense_ids(df, ["v", "k"], "gid", start=1, group_col="g").collect()}
    for g in "xyz":
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        assert [grouped[r[2]] for r in members] == list(range(1, len(members) + 1))


def test_first_seen_keeps_first_row_values(spark):
    df = spark.createDataFrame([("a", 3, "late"), ("a", 1, None), ("b", 2, "only")],
                               "k string, Row_ID int, v string")
    got = sorted(tuple(r) for r in first_seen(df, ["k"], carry=["v"], count_col="n").collect())
    assert got == [("a", 1, None, 2), ("b", 2, "only", 1)]


@pytest.mark.parametrize("force_shuffle", [False, True])
def test_composite_lookup_compares_parts(spark, force_shuffle):
    dim = spark.createDataFrame([(1, "ab", "c"), (2, "a", "bc"), (3, "hot", "x")],
                                "id long, p string, q string")
    rows = [(i, "hot", "x") for i in range(200)] + [(900, "a", "bc"), (901, "ab", "c"),
                                                      (902, None, "c"), (903, "abc", "")]
    facts = spark.createDataFrame(rows, "n int, P string, Q string")
    kwargs = {"max_broadcast_rows": 0, "hot_share": 0.05} if force_shuffle else {}
    out = join_dimension(facts, dim, [("P", "p"), ("Q", "q")], {"dim_id": "id"}, **kwargs)
    got = {r["n"]: r["dim_id"] for r in out.collect()}
    assert len(got) == len(rows)
    assert got[900] == 2 and got[901] == 1 and got[902] is None and got[903] is None
    assert all(got[i] == 3 for i in range(200))


def test_number_tolerance(spark):
    pairs = [(1.0, 1.00009, True), (1000.0, 1000.09, True), (0.0, 0.00009, True),
             (1.0, 1.00015, False), (None, None, True), (None, 1.0, False)]
    df = spark.createDataFrame(pairs, "a double, b double, want boolean")
    assert all(r[0] == r[1] for r in df.select(numbers_match(F.col("a"), F.col("b")), "want").collect())


def test_double_text_is_shortest_decimal(spark):
    vals = [14.0, 0.1, -13.5442, 0.0005, -0.0, 12345678.5, 5e-05, 1e16, None]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    got = [r[0] for r in df.select(double_to_text("d")).collect()]
    assert got == ["14.0", "0.1", "-13.5442", "0.0005", "0.0", "12345678.5", "5e-05",
                   "1e+16", None]


def test_name_folding(spark):
    df = spark.createDataFrame([("  ANA Ray ",), ("Ivo Šarić",)], "s string")
    assert [r[0] for r in df.select(trim_fold("s")).collect()] == ["ana ray", "ivo šarić"]
    assert [r[0] for r in df.select(fold_case_accents("s")).collect()] == ["  ana ray ",
                                                                          "ivo saric"]


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in pairs:
        find(n)
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in comps.values() for n in ms}


def test_components_match_union_find(spark):
    rnd = random.Random(9)
    pairs = sorted({(f"n{rnd.randint(0, 120):03d}", f"k{rnd.randint(0, 90)}") for _ in range(160)})
    got = {r["node"]: (r["label"], r["size"]) for r in
           shared_key_components(spark.createDataFrame(pairs, "node string, key string")).collect()}
    assert got == _union_find(pairs)


def test_a_chain_of_names_is_one_group(spark):
    pairs = [(f"n{i:03d}", f"k{j}") for i in range(150) for j in (i, i + 1)] + [("z", None)]
    got = shared_key_components(spark.createDataFrame(pairs, "node string, key string")).collect()
    assert {(r["label"], r["size"]) for r in got} == {("n000", 150), ("z", 1)}


def test_frequent_values_of_a_mostly_empty_column_are_found(spark):
    rows = [("a" if i % 4 == 0 else f"x{i}",) for i in range(40)] + [(None,)] * 20_000
    got = heavy_hitters(spark.createDataFrame(rows, "c string"), ["c"], report_share=0.2)
    assert [(r["value"], r["n_est"]) for r in got.collect()] == [("a", 10.0)]


def test_value_ranks_and_ties(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 2), ("c", None)], "s string, n int")
    got = sorted((r["column_name"], r["rank"], r["value"], r["n"]) for r in value_counts(df).collect())
    assert got == [("n", 1, "1", 2), ("n", 2, "2", 1), ("s", 1, "c", 2), ("s", 2, "a", 1),
                   ("s", 3, "b", 1)]


def test_heavy_hitters_find_frequent_values(spark):
    rows = [("hot",)] * 300 + [("warm",)] * 30 + [(f"v{i}",) for i in range(2670)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "c string")
    got = {r["value"]: r["n_est"] for r in heavy_hitters(df, ["c"]).collect()}
    assert got == {"hot": 300.0, "warm": 30.0}


def test_quantiles_and_distinct_estimates(spark):
    vals = list(range(1, 5001))
    df = spark.createDataFrame([(float(v), f"s{v % 70}", f"t{v}") for v in vals],
                               "x double, few string, many string")
    q = approx_quantiles(df, ["x"], [0.01, 0.5, 0.99]).collect()[0]
    assert q["n"] == 5000
    for p, name in [(0.01, "p01"), (0.5, "p50"), (0.99, "p99")]:
        assert abs(q[name] - p * 5000) <= 0.01 * 5000
    est = {r[0]: r[1] for r in approx_distinct_counts(df).collect()}
    assert est["few"] == 70.0
    assert abs(est["many"] - 5000) <= 0.05 * 5000


def test_explicit_date_pattern(spark):
    df = spark.createDataFrame([("03/04/2020",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s", "MM/dd/yyyy")).collect()]
    assert str(got[0]) == "2020-03-04 00:00:00" and got[1] is None
    with pytest.raises(Exception):
        spark.createDataFrame([("2020-03-04",)], "s string").select(
            parse_timestamp("s", "MM/dd/yyyy")).collect()
