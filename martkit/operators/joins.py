"""Joins whose strategy is chosen from checked sizes.

A side is broadcast only after counting it and finding it under a limit. Larger sides
join by shuffle; keys that hold a large share of the probe side are salted so that one
hot key (for example a customer with a third of all lines) is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that may be broadcast.
BROADCAST_MAX_ROWS = 200_000
# The same for a side of a few short columns, such as a dimension's key and id: about 100 MB.
NARROW_MAX_ROWS = 1_000_000
# Probe-side share above which a key counts as hot and is salted.
HOT_KEY_SHARE = 0.01
# Number of salt values a hot key is spread over.
SALT_BUCKETS = 64
# Fraction of the probe side sampled to find hot keys.
HOT_KEY_SAMPLE = 0.01


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
               what: str = "join side") -> DataFrame:
    """``df`` marked for broadcast when its counted size is within ``max_rows``."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def _hot_keys(df: DataFrame, keys: list[str], share: float, fraction: float) -> list[tuple]:
    """Keys that hold more than ``share`` of ``df``'s rows, estimated from a sample.

    At most ``1 / share`` keys can qualify, so the collected list is bounded. The
    estimate only steers salting; results are exact whatever it returns.
    """
    sample = df.select(*keys).sample(fraction=fraction, seed=17)
    total = sample.count()
    if total == 0:
        return []
    limit = max(int(total * share), 1)
    rows = (sample.groupBy(*keys).count().where(F.col("count") > limit)
            .limit(int(1 / share) + 1).collect())
    return [tuple(r[k] for k in keys) for r in rows]


def _is_unique(df: DataFrame, key: str) -> bool:
    """Whether every row has a value of ``key`` that no other row has."""
    rows, values = df.agg(F.count(F.lit(1)), F.count_distinct(key)).first()
    return rows == values


def _key_in(cols: list[Column], values: list[tuple]) -> Column:
    if not values:
        return F.lit(False)
    if len(cols) == 1:
        return cols[0].isin([v[0] for v in values])
    conds = []
    for v in values:
        conds.append(reduce(lambda a, b: a & b,
                            [c.eqNullSafe(F.lit(x)) if x is None else (c == F.lit(x))
                             for c, x in zip(cols, v)]))
    return reduce(lambda a, b: a | b, conds)


def join_dimension(df: DataFrame, dim: DataFrame, pairs: list[tuple[str, str]],
                   take: dict[str, str], how: str = "left",
                   max_broadcast_rows: int = BROADCAST_MAX_ROWS,
                   hot_share: float = HOT_KEY_SHARE,
                   salt_buckets: int = SALT_BUCKETS,
                   keys_from: DataFrame | None = None,
                   row_key: str | None = None, spread_by: str | None = None) -> DataFrame:
    """Join dimension columns onto ``df`` by an exact, part-by-part key.

    ``pairs`` maps row columns to dimension key columns; a NULL part never matches.
    ``take`` maps output names to dimension columns. With ``how="left"`` a miss gives
    NULLs and keeps the row; with ``"inner"`` it drops the row. Dimension keys must be
    unique. A dimension within ``max_broadcast_rows`` (counted) is broadcast; a larger one
    joins by shuffle, with keys holding more than ``hot_share`` of ``df`` salted. They are
    looked for in ``keys_from`` if it has the key columns, so that a ``df`` that is itself a
    chain of joins is not computed for it.

    ``row_key`` may name a column that tells the rows of ``df`` and ``keys_from`` apart. For a large
    dimension, only it and the keys are then sent to the dimension's rows, and what is found there
    is joined back by it, so that wide rows move once for any number of large dimensions.
    ``spread_by`` names a column of many values that spreads the rows of a hot key; without it their
    whole content does, and every column must be moved.
    """
    kcols = [f"_lk{i}" for i in range(len(pairs))]
    d = dim.select(*[F.col(dc).alias(k) for k, (_, dc) in zip(kcols, pairs)],
                   *[F.col(src).alias(out) for out, src in take.items()])
    fact_keys = [fc for fc, _ in pairs]

    def cond_for(left: DataFrame, right: DataFrame) -> Column:
        return reduce(lambda a, b: a & b,
                      [left[fc] == right[k] for fc, k in zip(fact_keys, kcols)])

    if d.count() <= max_broadcast_rows:
        return df.join(F.broadcast(d), cond_for(df, d), how).drop(*kcols)

    known = keys_from is not None and set(fact_keys) <= set(keys_from.columns)
    if row_key and known and _is_unique(keys_from, row_key):
        thin = keys_from.select(F.col(row_key).alias("_row"), *fact_keys)
        found = join_dimension(thin, dim, pairs, take, how, max_broadcast_rows, hot_share,
                               salt_buckets, keys_from, spread_by="_row").select("_row", *take)
        return df.join(found, F.col(row_key) == F.col("_row"), how).drop("_row")
    hot = _hot_keys(keys_from if known else df, fact_keys, hot_share, HOT_KEY_SAMPLE)
    if not hot:
        return df.join(d, cond_for(df, d), how).drop(*kcols)

    # A hot key's rows spread over `salt_buckets` values by a hash; its
    # single dimension row is copied once per salt value. Rows with a NULL key match nothing
    # and spread likewise.
    is_hot_row = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in fact_keys],
                        _key_in([F.col(c) for c in fact_keys], hot))
    row_hash = F.xxhash64(*[F.col(c) for c in ([spread_by] if spread_by else df.columns)])
    probe = df.withColumn("_salt", F.when(is_hot_row, F.pmod(row_hash, F.lit(salt_buckets)))
                          .otherwise(F.lit(0)).cast("int"))
    is_hot_dim = _key_in([F.col(c) for c in kcols], hot)
    build = d.withColumn("_salt", F.explode(
        F.when(is_hot_dim, F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
        .otherwise(F.array(F.lit(0)))))
    cond = cond_for(probe, build) & (probe["_salt"] == build["_salt"])
    joined = probe.join(build, cond, how)
    return joined.select(*[probe[c] for c in df.columns], *[build[o] for o in take])
