"""Nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions, several times with another rotation and shift,
and ordered along a Hilbert curve each time. The orderings are sorted by range, so no task
holds a whole one. Vectors that are near in space are often near on one of the curves: each
query takes the rows in a window around its place on every curve, merges the windows and
ranks the rows by their true distance.

Windows find nearly all neighbours where vectors form groups, and fewer the more vectors there
are without any. So the distance of the k-th row found is a bound for an exact check: the
queries, in blocks of fixed size, pass over all rows, and rows within a query's bound that the
windows missed are added. With ``complete=False`` the check is left out and the result is
approximate.

Vectors that are NULL, zero, or hold NULL or non-finite components take no part. All vectors
must have one length. Equal distances go to the smaller id. Fewer rows than k give all of
them. Rows that repeat an id are candidates each on its own. An empty table gives an empty
result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.ordering import dense_ids
from martkit.session import cut_lineage, read_table

CURVES = 24
DIMENSIONS = 8
BITS = 7
WINDOW = 64
QUERY_BLOCK = 2000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of grid cells (rows of unsigned coordinates) on the Hilbert curve.

    Skilling's transform ("Programming the Hilbert curve", 2004), for all rows at once.
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        turn = np.where(x[n - 1] & q, turn ^ (q - 1), turn)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = np.asarray(vectors.flatten(), float)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def curve_keys(vector: Column, length: int, spread: float, curves: int) -> Column:
    """An array with each vector's key on every curve. ``spread`` is the components' scale."""
    random = np.random.default_rng(11)
    dims = min(DIMENSIONS, length)
    turns = [np.linalg.qr(random.normal(size=(length, length)))[0][:, :dims]
             for _ in range(curves)]
    shifts = random.uniform(-0.2, 0.2, size=(curves, dims))

    @F.arrow_udf("array<bigint>")
    def keys(vectors: pa.Array) -> pa.Array:
        x, top = _matrix(vectors), (1 << BITS) - 1
        found = [hilbert_keys(np.clip(((x @ turn / (6 * spread)) + 0.5 + shift) * top, 0, top)
                              .astype(np.int64), BITS) for turn, shift in zip(turns, shifts)]
        offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * curves)
        return pa.ListArray.from_arrays(offsets, pa.array(np.stack(found, axis=1).ravel()))

    return keys(vector)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _distance(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                              lambda total, v: total + v))


def _first_k(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def window_neighbours(rows: DataFrame, k: int, curves: int = CURVES,
                      window: int = WINDOW) -> DataFrame:
    """(query_id, row, id, score, rank): the nearest rows in the curve windows of each query.

    ``rows`` has (row, id, vector array<double>, is_query).
    """
    shape = rows.agg(F.max(F.size("vector")), F.sqrt(F.avg(F.aggregate(
        "vector", F.lit(0.0), lambda t, v: t + v * v) / F.size("vector")))).first()
    if shape[0] is None:
        return rows.select(F.col("id").alias("query_id"), "row", "id", F.lit(0.0).alias("score"),
                           F.lit(1).alias("rank")).limit(0)
    keys = rows.select("row", "is_query", F.posexplode(
        curve_keys(F.col("vector"), shape[0], shape[1], curves)).alias("curve", "key"))
    placed = dense_ids(keys, ["key", "row"], id_col="place", start=0, group_col="curve")
    block = F.floor(F.col("place") / window)
    near = placed.select("curve", "row", "place", block.alias("block"))
    asked = placed.where("is_query").select(
        "curve", F.col("row").alias("query"), F.col("place").alias("at"),
        F.explode(F.array(block - 1, block, block + 1)).alias("block"))
    pairs = (asked.join(near, ["curve", "block"])
             .where((F.abs(F.col("place") - F.col("at")) <= window) & (F.col("row") != F.col("query")))
             .select("query", "row").distinct())
    queries = rows.select(F.col("row").alias("query"), F.col("id").alias("query_id"),
                          F.col("vector").alias("wanted"))
    ranked = (pairs.join(queries, "query").join(rows.select("row", "id", "vector"), "row")
              .select("query_id", "row", "id", _distance(F.col("wanted"), F.col("vector")).alias("score")))
    return _first_k(ranked, k)


def _within_bounds(rows: DataFrame, ids: np.ndarray, own: np.ndarray, queries: np.ndarray,
                   bounds: np.ndarray, k: int) -> DataFrame:
    """(query_id, row, id, score) of the rows within the bound of a query, at most k for each
    query and batch of rows."""
    norms = (queries ** 2).sum(axis=1)

    def compare(batches):
        for batch in batches:
            if not len(batch):
                continue
            row, id_, x = (np.asarray(batch.column(0)), np.asarray(batch.column(1)),
                           _matrix(batch.column(2)))
            square = norms[:, None] + (x ** 2).sum(axis=1) - 2 * queries @ x.T
            limit = (bounds ** 2 + 1e-9 * (1 + norms))[:, None]
            q, r = np.nonzero((square <= limit) & (own[:, None] != row))
            # Added up from left to right, as ``_distance`` does, so that both give the same number.
            exact = np.sqrt(np.add.accumulate((x[r] - queries[q]) ** 2, axis=1)[:, -1])
            order = np.lexsort([id_[r], exact, q])
            q, r, exact = q[order], r[order], exact[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            first = rank < k
            yield pa.RecordBatch.from_pydict({
                "query_id": ids[q[first]], "row": row[r[first]], "id": id_[r[first]],
                "score": exact[first]})

    return rows.select("row", "id", "vector").mapInArrow(
        compare, "query_id bigint, row bigint, id bigint, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10,
                       id_col: str = "vec_id", vector_col: str = "embedding",
                       curves: int = CURVES, window: int = WINDOW,
                       complete: bool = True) -> DataFrame:
    """(query_id, rank, id, score): the k nearest other rows of each query row."""
    vector = F.col(vector_col).cast("array<double>")
    rows = cut_lineage(vectors.where(_usable(vector) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query")))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    found = cut_lineage(window_neighbours(rows, k, curves, window))
    if not complete:
        return found.select("query_id", "rank", "id", "score")
    bound = (found.where(F.col("rank") == k).groupBy("query_id").agg(F.max("score").alias("bound")))
    asked = cut_lineage(rows.where("is_query").join(
        bound, F.col("id") == F.col("query_id"), "left").select("row", "id", "vector", "bound"))
    blocks = -(-asked.count() // QUERY_BLOCK)
    result = found.drop("rank")
    for i in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == i).toArrow().to_pandas()
        if len(block):
            result = result.unionByName(_within_bounds(
                rows, block["id"].to_numpy(np.int64), block["row"].to_numpy(np.int64),
                np.stack(block["vector"].to_list()).astype(float),
                block["bound"].fillna(np.inf).to_numpy(float), k))
    return _first_k(result.distinct(), k).select("query_id", "rank", "id", "score")


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector (by id), searched among all."""
    vectors = read_table(spark, source_dir, "embeddings")
    found = nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
