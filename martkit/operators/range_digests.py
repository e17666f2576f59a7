"""Comparing two tables by digests of key ranges, so that only ranges that differ are read.

A digest sums up two 64-bit hashes of every row in a range of keys. Each side is aggregated on its
own, without a join of rows, and a digest table has one row for each range. It can be stored with
a load, so that a later comparison doesn't read the load at all where nothing changed.

Digests compare values exactly. Where numbers may differ by a tolerance, a range with a difference
within it is read too, and the comparison of its rows then finds nothing: equal digests never hide a
difference, unequal ones only say where to look. Columns should have the same types on both sides.
Rows with a NULL key belong to no range and take no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import small_side

# Keys in one range.
RANGE_WIDTH = 10_000
# Up to so many ranges are named in the filter of a scan, which then skips other row groups; more
# are joined as a table.
LISTED_RANGES = 200


def _range(key: str, width: int) -> Column:
    return F.floor(F.col(key) / width).cast("bigint")


def row_hashes(key: str, columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row's key and values. Equal rows have equal hashes."""
    values = [F.col(f"`{c}`") for c in columns]
    nulls = F.concat(F.lit(""), *[F.when(v.isNull(), "1").otherwise("0") for v in values])
    return [F.xxhash64(F.lit(seed), F.col(key).cast("bigint"), nulls, *values) for seed in (1, 2)]


def range_digests(df: DataFrame, key: str, columns: list[str],
                  width: int = RANGE_WIDTH) -> DataFrame:
    """(key_range, n_rows, digest) of each range of ``width`` keys that has rows."""
    sums = [F.sum(h.cast("decimal(38,0)")).cast("string") for h in row_hashes(key, columns)]
    return (df.where(F.col(key).isNotNull()).groupBy(_range(key, width).alias("key_range"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.concat_ws(":", *sums).alias("digest")))


def differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """(key_range) of the digests that one side lacks or that are not the same."""
    r = right.select("key_range", F.struct("n_rows", "digest").alias("_right"))
    return (left.select("key_range", F.struct("n_rows", "digest").alias("_left"))
            .join(r, "key_range", "full_outer")
            .where(~F.col("_left").eqNullSafe(F.col("_right"))).select("key_range"))


def rows_in_ranges(df: DataFrame, key: str, ranges: DataFrame,
                   width: int = RANGE_WIDTH) -> DataFrame:
    """The rows of ``df`` whose key lies in one of ``ranges``."""
    few = [r[0] for r in ranges.limit(LISTED_RANGES + 1).collect()]
    if len(few) > LISTED_RANGES:
        listed = small_side(ranges.select(F.col("key_range").alias("_range")))
        return (df.withColumn("_range", _range(key, width)).join(listed, "_range", "left_semi")
                .drop("_range"))
    k = F.col(key)
    return df.where(reduce(lambda a, b: a | b, [
        (k >= n * width) & (k < (n + 1) * width) for n in sorted(few)], F.lit(False)))
