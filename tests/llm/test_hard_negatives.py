"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from martkit.llm.hard_negatives import ScoreBounds, encode, mine_negatives, whole_products


def _expected(rows, every):
    rows = [(i, label, np.floor(256 * np.array(v, float)).astype(np.int64))
            for i, v, label in rows]
    for anchor, own, a in rows:
        if anchor % every:
            continue
        scored = sorted((-int(v @ a), i, label) for i, label, v in rows
                        if i != anchor and len(v) == len(a))
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            fits = [s for s in scored if s[2] != own and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            for rank, (n, negative, _) in enumerate(fits, 1):
                yield anchor, positive, rank, negative, -p, -n


def test_negatives_equal_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(5, 20))
    x = (centres[np.arange(400) % 5] + random.normal(size=(400, 20))).astype("f4")
    x[100:180] = x[100]  # many rows share a vector, so scores tie
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in
            enumerate(zip(x, random.integers(0, 4, 400)))]
    rows += [(1000 + i, random.normal(size=3).tolist(), i % 2) for i in range(40)]
    rows += [(2000, [0.0] * 20, 1), (2001, [], 1), (2020, [], 2)]
    odd = [(3000, None, 1), (3020, [None] * 20, 1), (3040, [float("nan")] * 20, 1),
           (3060, [float("inf")] * 20, 1), (3080, [1.0] * 20, None)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    table = table.withColumn("score", F.lit("a name used inside")).repartition(3)
    want = sorted(_expected(rows, 20))
    got = mine_negatives(table, F.col("vec_id") % 20 == 0, pass_bytes=1500)
    assert sorted(map(tuple, got.collect())) == want
    assert mine_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_intervals_hold_every_score_and_exclude_some():
    random = np.random.default_rng(4)
    vectors = random.integers(-300, 300, size=(500, 70))
    vectors[:3] = 0
    codes = encode(vectors)
    for query in vectors[:20]:
        low, high = ScoreBounds(query)(*codes)
        scores = whole_products(vectors, query)
        assert (low <= scores).all() and (scores <= high).all()
    own = (vectors[19] ** 2).sum()
    assert (ScoreBounds(vectors[19])(*codes)[1] < 0.9 * own).mean() > 0.5


def test_large_products_stay_exact():
    big = np.array([[1 << 40, 1], [1 << 62, 1 << 62]])
    assert whole_products(big, np.array([1 << 20, 1])).tolist() == [(1 << 60) + 1, (1 << 63) - 1]
