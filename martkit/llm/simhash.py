"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; a bit is 1 if it is set in over half of the hashes
of the document's word shingles. Two documents are linked when their fingerprints differ
in few bits.

Links are found without comparing all pairs. The fingerprint is cut into so few segments
that two linked fingerprints differ by at most one bit in one of them. Each segment is
indexed once for every bit of it, with that bit blanked out (its deletion variants), so
such fingerprints share a variant: an equality join finds them, and the full bit distance
is then checked. Exact copies have one fingerprint and join once, whatever their number.
Variants shared by very many fingerprints are split further by the bits outside the
segment, which keeps every link.

Odd input: a NULL or empty text has fingerprint zero and is linked like any other. A text
with fewer words than a shingle is hashed whole. Repeated rows are linked as copies. An
empty table gives an empty result.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.components import connected_components
from martkit.session import cut_lineage, read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# A segment value held by more distinct fingerprints than this gets finer join keys.
CROWDED = 500

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1,
                           bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text as an unsigned integer.

    A-Z count as a-z; words are parted by blanks, tabs and line ends.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)]
    shingles = (map(b" ".join, zip(*runs)) if len(words) >= shingle_words
                else [b" ".join(words)])
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
                         np.uint64, n)
    places = (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel()
    set_bits = np.bincount(places, minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(set_bits.ravel() * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A bigint column with the fingerprint of each text."""

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t or b"", shingle_words) for t in texts),
                            np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    text = F.col(text) if isinstance(text, str) else text
    return prints(text.cast("binary"))


def _as_long(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of as few segments as leave one with at most one differing bit.
    Two at least, so that a variant's bits and the number of its blank fit in one key."""
    n = max(2, (max_distance + 2) // 2)
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _outside_pieces(first: int, width: int, pieces: int) -> list[int]:
    """Masks that share out the bits outside a segment."""
    outside = [b for b in range(BITS) if not first <= b < first + width]
    return [_as_long(sum(1 << b for b in outside[i::pieces])) for i in range(pieces)]


def _variants(prints: DataFrame, max_distance: int) -> DataFrame:
    """One row for each fingerprint and blanked bit: (variant, blank, fp, node)."""
    keys = []
    for first, width in _segments(max_distance):
        value = F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << width) - 1))
        for bit in range(width):
            kept = value.bitwiseAND(F.lit(~(1 << bit)))
            blank = first + bit
            keys.append(F.struct(kept.bitwiseXOR(F.lit(_as_long(blank << 57))).alias("variant"),
                                 F.lit(blank).cast("byte").alias("blank")))
    return prints.select(F.explode(F.array(*keys)).alias("k"), "fp", "node").select(
        "k.variant", "k.blank", "fp", "node")


def _join_variants(variants: DataFrame, keys: list[str], max_distance: int) -> DataFrame:
    """Pairs of nodes that share ``keys`` and are near in all bits.

    Fingerprints with equal segments share every variant of it; only the variant that
    blanks the segment's first bit reports them.
    """
    a, b = variants.alias("a"), variants.alias("b")
    differing = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    reports = F.lit(False)
    for first, width in _segments(max_distance):
        inside = differing.bitwiseAND(F.lit(_as_long(((1 << width) - 1) << first)))
        reports = reports | (F.col("a.blank").between(first, first + width - 1)
                             & ((inside != 0) | (F.col("a.blank") == first)))
    same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]
    on = (F.col("a.fp") < F.col("b.fp")) & (F.bit_count(differing) <= max_distance) & reports
    for s in same:
        on = s & on
    return a.join(b, on).select(F.col("a.node").alias("left"), F.col("b.node").alias("right"))


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE,
                        crowded: int = CROWDED) -> DataFrame:
    """(left, right) nodes of all pairs of distinct fingerprints within ``max_distance``.

    ``prints`` has one row (fp bigint, node) for each distinct fingerprint. A pair may be
    reported more than once.
    """
    variants = _variants(prints, max_distance)
    segments = _segments(max_distance)
    values = F.array(*[
        F.struct(F.lit(first).alias("first"),
                 F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << width) - 1))
                 .alias("value")) for first, width in segments])
    # A variant joins two values of its segment at most, so one of them is crowded
    # wherever the variant is.
    hot = cut_lineage(prints.select(F.explode(values).alias("s")).groupBy("s.first", "s.value")
                      .count().where(F.col("count") > crowded).select("first", "value"))
    if hot.isEmpty():
        return _join_variants(variants, ["variant"], max_distance)
    hot_keys = None
    for first, width in segments:
        blanked = F.explode(F.array(*[
            F.col("value").bitwiseAND(F.lit(~(1 << bit)))
            .bitwiseXOR(F.lit(_as_long((first + bit) << 57))) for bit in range(width)]))
        part = hot.where(F.col("first") == first).select(blanked.alias("variant"))
        hot_keys = part if hot_keys is None else hot_keys.union(part)
    hot_keys = cut_lineage(hot_keys.distinct())
    # The bits outside the segment differ in max_distance places at most, so of one more
    # pieces than that, one is equal.
    split = None
    for first, width in segments:
        inside = F.col("blank").between(first, first + width - 1)
        pieces = F.array(*[F.struct(F.lit(i).alias("piece"),
                                    F.col("fp").bitwiseAND(F.lit(mask)).alias("bits"))
                           for i, mask in enumerate(
                               _outside_pieces(first, width, max_distance + 1))])
        split = F.when(inside, pieces) if split is None else split.when(inside, pieces)
    fine = (variants.join(hot_keys, "variant", "left_semi")
            .select("variant", "blank", "fp", "node", F.explode(split).alias("p"))
            .select("variant", "blank", "fp", "node", "p.piece", "p.bits"))
    plain = variants.join(hot_keys, "variant", "left_anti")
    return _join_variants(plain, ["variant"], max_distance).unionByName(
        _join_variants(fine, ["variant", "piece", "bits"], max_distance))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(id, fingerprint bigint, component_id) for every row of ``docs``.

    component_id is the smallest id that can be reached over links, the row's own id
    included. Rows with a NULL id have a fingerprint and no component.
    """
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("node"), fingerprint(text_col, shingle_words).alias("fp")))
    distinct = cut_lineage(rows.where(F.col("node").isNotNull())
                           .groupBy("fp").agg(F.min("node").alias("node")))
    links = linked_fingerprints(distinct, max_distance)
    labels = connected_components(links, "left", "right")
    groups = (distinct.join(labels, "node", "left")
              .select("fp", F.coalesce("label", "node").alias("component_id")))
    found = rows.join(groups, "fp", "left")
    return found.select(F.col("node").alias(id_col), F.col("fp").alias("fingerprint"),
                        F.when(F.col("node").isNotNull(), F.col("component_id"))
                        .alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the smallest id.

    Rows without an id stay. Of rows that repeat an id, which count as copies of one
    document, the smallest by text stays.
    """
    groups = cut_lineage(near_duplicates(docs, id_col, text_col, shingle_words, max_distance))
    copies = groups.where(F.col("component_id") != F.col(id_col)).select(id_col)
    repeated = cut_lineage(groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count()
                           .where(F.col("count") > 1).select(id_col))
    if repeated.isEmpty():
        return docs.join(copies.distinct(), id_col, "left_anti").select(*docs.columns)
    once = docs.join(copies.union(repeated).distinct(), id_col, "left_anti")
    first = (docs.join(repeated, id_col, "left_semi").join(copies.distinct(), id_col, "left_anti")
             .groupBy(id_col)
             .agg(F.min(F.struct(text_col, *[c for c in docs.columns if c != text_col]))
                  .alias("_row")).select("_row.*"))
    return once.select(*docs.columns).unionByName(first.select(*docs.columns))


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint (hexadecimal) and its group's smallest id."""
    groups = near_duplicates(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                         .alias("fingerprint"), "component_id")
