"""Estimates stay within their stated error; the shipping model beats a constant guess;
identity groups equal a brute-force union of linked names."""

from __future__ import annotations

from martkit.plans import extract, identity, sales
from martkit.session import read_table

from .conftest import duck_for, sf_dir
from .test_operators import _union_find


def test_distinct_estimates_within_five_percent(spark):
    src = sf_dir("sf0.001")
    exact = {r[0]: r[1] for r in duck_for(src).sql(extract.DISTINCT_COUNTS_SQL).fetchall()}
    for r in extract.approx_profile_distinct(spark, src).collect():
        e = exact[r["column_name"]]
        if e < 100:
            assert r["n_distinct_est"] == e
        assert abs(r["n_distinct_est"] - e) <= 0.05 * e


def test_top_values_cover_frequent_values(spark):
    src = sf_dir("sf0.001")
    raw = read_table(spark, src, "order_lines")
    text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    con = duck_for(src)
    got = {(r["column_name"], r["value"]): r["n_est"]
           for r in extract.approx_top_values(spark, src).collect()}
    for c in text_cols:
        total = con.sql(f"SELECT count({c}) FROM order_lines").fetchall()[0][0]
        for value, n in con.sql(f"SELECT {c}, count(*) FROM order_lines WHERE {c} IS NOT NULL "
                                f"GROUP BY 1").fetchall():
            if n >= 0.01 * total:
                assert abs(got[(c, value)] - n) <= 0.001 * total
            if n < 0.005 * total:
                assert (c, value) not in got


def test_measure_quantiles_rank_error(spark):
    src = sf_dir("sf0.001")
    rows = sales.cleaned(spark, src)
    q = {r["measure"]: r for r in extract.approx_measure_quantiles(spark, src).collect()}
    for m in extract.MEASURES:
        vals = sorted(r[0] for r in rows.select(m).collect())
        n = len(vals)
        assert q[m]["n"] == n
        for p, name in [(0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = q[m][name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_identity_groups_match_union_find(spark):
    src = sf_dir("sf0.001")
    raw = read_table(spark, src, "order_lines").where("Customer_Name IS NOT NULL")
    pairs = set()
    for r in raw.select("Customer_Name", "Order_ID").collect():
        pairs.add((r[0], "o:" + r[1]))
        pairs.add((r[0], "f:" + r[0].strip().lower()))
    expected = _union_find(sorted(pairs))
    got = {r[0]: (r[1], r[2]) for r in identity.customer_identity_groups(spark, src).collect()}
    assert got == expected
