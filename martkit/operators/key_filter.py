"""Telling the rows that may have one of many keys from the others, without moving any row.

A join by key sends all rows of both sides over the network, also where few keys match. Here each
key sets one bit of a bitmap that every task gets. Rows whose bit is not set certainly have none of
the keys and stay where they are, so that only the others need the join. A few of these have no such
key either: the join that follows must decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import cut_lineage

BITS_PER_KEY = 32
# The bitmap takes at most 64 MB. With more keys than fit, more rows are joined than need be.
MOST_BITS = 1 << 29


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``keys``. Only those that may have one are joined with them."""
    near, others = split_by_keys(rows, keys, key)
    return near.join(keys.select(key), key, "left_anti").select(*rows.columns).unionByName(others)


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have a ``key`` of ``keys``, and those that have none.

    Every row is in one of the two. NULL counts as a key like any other.
    """
    bits = min(max(keys.count(), 1) * BITS_PER_KEY, MOST_BITS)
    place = (F.pmod(F.xxhash64(F.col(key).cast(rows.schema[key].dataType)), F.lit(bits)) + 1)
    block = F.bitmap_bucket_number("_place")
    bitmap = cut_lineage(keys.select(place.alias("_place")).select("_place", block.alias("_block"))
                         .repartition("_block").groupBy("_block")
                         .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    placed = rows.withColumn("_place", place).withColumn("_in_block", block)
    found = placed.join(F.broadcast(bitmap), F.col("_in_block") == F.col("_block"), "left")
    bit = F.expr("getbit(CAST(conv(hex(substring(_bits, CAST(bitmap_bit_position(_place) DIV 8 AS INT)"
                 " + 1, 1)), 16, 10) AS INT), CAST(bitmap_bit_position(_place) % 8 AS INT))")
    hit = F.coalesce(bit == 1, F.lit(False))
    return found.where(hit).select(*rows.columns), found.where(~hit).select(*rows.columns)
