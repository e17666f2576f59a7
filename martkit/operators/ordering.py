"""Order-dependent numbering at scale: dense ids, first-seen order, exact samples.

None of these puts all rows in one task. Dense ids sort by range (Spark samples the key
to balance the ranges), materialise the sorted rows once, count rows per sorted
partition, and add each partition's offset to the row's position inside it. Rows with a
unique whole-number key need no sort: bitmaps of the keys tell each row its place. Exact samples bucket rows by a prefix of their hash, count buckets, and
find the cut-off key in the one bucket that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition row number in 33 bits


def dense_ids(df: DataFrame, order_by: list[Column | str], id_col: str = "id",
              start: int = 1, group_col: str | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order_by``.

    ``order_by`` must order the rows totally (end it with a unique column), so the ids do
    not depend on partitioning. With ``group_col`` the numbering restarts in every group
    (use it for a handful of groups: their sizes are collected). The sorted rows are
    written once to the checkpoint folder; the per-partition counts and the numbering
    both read that same copy.
    """
    keys = ([group_col] if group_col else []) + list(order_by)
    ordered = cut_lineage(df.orderBy(*keys))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    staged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    by = [part.alias("_part")] + ([F.col(group_col).alias("_grp")] if group_col else [])
    rows = staged.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).collect()
    per_part: dict[int, int] = {}
    per_group: dict = {}
    for r in rows:
        per_part[r["_part"]] = per_part.get(r["_part"], 0) + r["_n"]
        if group_col:
            per_group[r["_grp"]] = per_group.get(r["_grp"], 0) + r["_n"]
    if not per_part:
        return ordered.withColumn(id_col, F.lit(None).cast("bigint")).limit(0)
    offsets, running = [], 0
    for p in range(max(per_part) + 1):
        offsets.append(running)
        running += per_part.get(p, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                             (part + 1).cast("int"))
    position = offset_of + local
    if group_col:
        # Groups are contiguous in the sorted order; a group starts after all smaller ones.
        starts, running = [], 0
        for g in sorted(per_group, key=lambda v: (v is not None, v)):
            starts.append((g, running))
            running += per_group[g]
        start_of = F.lit(None).cast("bigint")
        for g, st in starts:
            match = F.col(group_col).isNull() if g is None else (F.col(group_col) == F.lit(g))
            start_of = F.when(match, F.lit(st).cast("bigint")).otherwise(start_of)
        position = position - start_of
    numbered = staged.withColumn(id_col, F.lit(start).cast("bigint") + position)
    return numbered.drop("_mid")


# Width of a key range that one task numbers; unique keys put no more rows than this in it.
KEY_RANGE = 250_000
# Keys in one bitmap (4 KB), and the most bitmaps that every task gets (64 MB).
BITMAP_KEYS = 32_768
MOST_BITMAPS = 16_384


def ids_by_key(df: DataFrame, key: str, id_col: str = "id", keys_from: DataFrame | None = None,
               width: int = KEY_RANGE, most_bitmaps: int = MOST_BITMAPS) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... in the order of ``key``, a unique whole number.

    Bitmaps say which keys there are, and a row's id is the number of keys up to its own, so rows
    are numbered where they are. ``keys_from`` may name a frame with the same keys that is cheaper
    to read, such as the stored rows from which ``df`` was joined together. Meant for row numbers,
    which lie close together. Keys that need more than ``most_bitmaps`` or that are not unique are
    numbered by ranges of ``width`` keys instead, which moves the rows.
    """
    number = F.col(key).cast("bigint")
    block, place = F.shiftright(number, 15), number.bitwiseAND(F.lit(BITMAP_KEYS - 1))
    source = df if keys_from is None else keys_from
    keys = source.where(number.isNotNull()).select(block.alias("_block"), place.alias("_place"))
    bitmaps = cut_lineage(keys.repartition("_block").groupBy("_block").agg(
        F.count(F.lit(1)).alias("_n"), F.bitmap_construct_agg("_place").alias("_bits")))
    blocks, rows, distinct = bitmaps.agg(F.count(F.lit(1)), F.sum("_n"),
                                         F.sum(F.bitmap_count("_bits"))).first()
    if blocks > most_bitmaps or rows != distinct:
        return _ids_by_range(df, key, id_col, source, width)
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counted = bitmaps.select(F.col("_block").alias("_in_block"), "_bits",
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # The whole bytes before the key's own, and the bits of that byte up to the key.
    position = F.expr(
        "_before + bitmap_count(substring(_bits, 1, CAST(_place DIV 8 AS INT)))"
        " + bit_count(CAST(conv(hex(substring(_bits, CAST(_place DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)"
        " & (shiftleft(2, CAST(_place % 8 AS INT)) - 1))")
    return (df.withColumn("_place", place).join(F.broadcast(counted), block == F.col("_in_block"))
            .select(*df.columns, position.cast("bigint").alias(id_col)))


def _ids_by_range(df: DataFrame, key: str, id_col: str, keys_from: DataFrame,
                  width: int) -> DataFrame:
    """Ids as ``ids_by_key`` gives them: rows are counted by fixed ranges of the key, and a range's
    rows are numbered after all smaller ranges."""
    def bucket(c: str) -> Column:
        return F.floor(F.col(c) / width)

    counts = keys_from.groupBy(bucket(key).alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return (df.withColumn("_range", bucket(key)).withColumn("_within", within)
            .join(offsets, "_range")
            .select(*df.columns, (F.col("_before") + F.col("_within")).alias(id_col)))


def first_seen(df: DataFrame, keys: list[str], order_col: str = "Row_ID",
               carry: list[str] | None = None, first_col: str = "first_row_id",
               count_col: str | None = None) -> DataFrame:
    """One row per distinct key with the smallest ``order_col`` holding it.

    ``carry`` columns are taken from that first row (``min_by``), so later rows with other
    values are ignored. NULL key parts group together. Partial aggregation runs before the
    shuffle, so a key holding a large share of rows sends one row per task, not its rows.
    """
    aggs = [F.min(order_col).alias(first_col)]
    if carry:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in carry]), F.col(order_col))
                    .alias("_first"))
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    if carry:
        out = out.select(*keys, first_col, *[F.col(f"_first.{c}").alias(c) for c in carry],
                         *([count_col] if count_col else []))
    return out


def sample_round(fraction: float, n: int) -> int:
    """Exact sample size: round(fraction * n), half to even."""
    return int(round(fraction * n))


def sample_hash(key: Column | str, seed: int) -> Column:
    """Lower-case hex MD5 of '<seed>:<key>', the order an exact sample draws rows in."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


# Rows of the cut bucket above which the bucket is split again by a longer hash prefix.
_CUT_BUCKET_MAX_ROWS = 5_000
_PREFIX_STEP = 3

HASH_COL = "_h"


def with_sample_hash(df: DataFrame, key: str, seed: int) -> DataFrame:
    """``df`` plus ``_h``, the hash that orders rows for an exact sample."""
    return df.withColumn(HASH_COL, sample_hash(key, seed))


def find_sample_cut(hashed: DataFrame, key: str, fraction: float,
                    bucket_rows: int = _CUT_BUCKET_MAX_ROWS):
    """Locate the last sampled row of an exact sample over a frame holding ``_h``.

    Returns (n, k, cut) where cut is None when nothing is sampled, "all" when everything
    is, else the (hash, key) of the k-th row in (hash, key) order. Rows are counted by a
    hash prefix (partial aggregation), the bucket holding the cut is split by longer
    prefixes while it has more than ``bucket_rows``, and only that bucket is sorted.
    """
    prefix, before, n, k = "", 0, None, None
    prefix_len = _PREFIX_STEP
    while True:
        rows = (hashed.where(F.col(HASH_COL).startswith(prefix))
                .groupBy(F.substring(HASH_COL, 1, prefix_len).alias("_b"))
                .agg(F.count(F.lit(1)).alias("_n")).collect())
        counts = sorted((r["_b"], r["_n"]) for r in rows)
        if n is None:
            n = sum(c for _, c in counts)
            k = sample_round(fraction, n)
            if k == 0:
                return n, k, None
            if k == n:
                return n, k, "all"
        running = before
        cut_bucket, cut_count = None, 0
        for b, c in counts:
            if running + c >= k:
                cut_bucket, cut_count = b, c
                break
            running += c
        before, prefix = running, cut_bucket
        if cut_count <= bucket_rows or prefix_len >= 32:
            break
        prefix_len = min(prefix_len + _PREFIX_STEP, 32)
    bucket = hashed.where(F.col(HASH_COL).startswith(prefix)).select(HASH_COL, key)
    cut = bucket.orderBy(HASH_COL, key).offset(k - before - 1).limit(1).collect()[0]
    return n, k, (cut[HASH_COL], cut[key])


def sample_flag(cut, key: str) -> Column:
    """True for rows at or before the cut in (``_h``, key) order."""
    if cut is None:
        return F.lit(False)
    if cut == "all":
        return F.lit(True)
    cut_h, cut_key = cut
    h = F.col(HASH_COL)
    return (h < F.lit(cut_h)) | ((h == F.lit(cut_h)) & (F.col(key) <= F.lit(cut_key)))


def exact_sample_flag(df: DataFrame, key: str, fraction: float, seed: int,
                      flag_col: str = "in_sample") -> tuple[DataFrame, int, int]:
    """Flag exactly round(fraction * n) rows: the first by (hash, key).

    Returns (frame with ``flag_col``, n, k). The key must be unique and non-NULL.
    """
    hashed = with_sample_hash(df, key, seed)
    n, k, cut = find_sample_cut(hashed, key, fraction)
    return hashed.withColumn(flag_col, sample_flag(cut, key)).drop(HASH_COL), n, k
