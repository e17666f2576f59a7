"""Nearest neighbours against distances to all rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from martkit.llm.neighbours import hilbert_keys, nearest_neighbours


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array([[x, y] for x in range(8) for y in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(64))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(5)
    x = (random.normal(size=(400, 12)) + 6 * random.normal(size=(8, 12))[np.arange(400) % 8]).astype("f4")
    x[50:90] = x[50]  # a vector that many rows share
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(1000, None, 1), (1100, [0.0] * 12, 1), (1200, [None] * 12, 1), (1300, [float("nan")] * 12, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, rank int")
    query = F.col("vec_id") % 50 == 0
    want = []
    for q in range(0, 400, 50):
        d = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        d[q] = np.inf
        want += [(q, r + 1, int(i)) for r, i in enumerate(np.lexsort([np.arange(400), d])[:10])]
    got = nearest_neighbours(table, query).collect()
    assert sorted((r["query_id"], r["rank"], r["id"]) for r in got) == want
    near = nearest_neighbours(table, query, complete=False).collect()
    found = {(r["query_id"], r["id"]) for r in near} & {(q, i) for q, _, i in want}
    assert len(found) >= 0.95 * len(want)
    assert nearest_neighbours(table.limit(0), query).count() == 0
    assert nearest_neighbours(table.where("vec_id < 3"), query).count() == 2


def test_curves_alone_find_the_neighbours_of_stored_vectors(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    query = F.col("vec_id") % 100 == 0
    pairs = lambda df: {(r["query_id"], r["id"]): r["score"] for r in df.collect()}
    exact = pairs(nearest_neighbours(table, query))
    near = pairs(nearest_neighbours(table, query, complete=False))
    shared = set(near) & set(exact)
    assert len(shared) >= 0.9 * len(exact)
    assert all(near[p] == exact[p] for p in shared)
