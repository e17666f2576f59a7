"""Finding benchmark items inside training documents, also in edited or paraphrased form.

N-grams of three words seed the search, next to each other or with a gap of one word, so that items
with every third word replaced still have some. A rare one, which few items share, is enough to
join a passage to an item. Common ones count where two of them lie on the same or neighbouring
diagonals, since edits may leave no others whole. The passage is then aligned with the item by the
Smith-Waterman algorithm on words, so replaced, added and dropped words only lower the score. The score is the alignment's share of the best possible one.
Passages that hold too few of the item's words to reach the wanted score are passed over first,
which costs no match and makes common n-grams cheap.

Workers get the benchmark's words, never the corpus's. The benchmark is handled in blocks
of a fixed number of words, so what is sent stays bounded however large it is.

Odd input: NULL and empty documents and items match nothing, nor does an item of fewer than
three words, which says too little. Repeated items and rows are reported as often as they
occur. Case and punctuation don't matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.words import hashed_words, mix
from martkit.session import read_table

# Places of a seed's words: three in a row, and with a gap after the second.
SEEDS = ((0, 1, 2), (0, 1, 3))
# An n-gram that more entries of the benchmark share is common.
RARE = 4
MATCHED = 0.5
# Words of benchmark items sent to the workers at a time (8 bytes each, 16 per n-gram).
BLOCK_WORDS = 2_000_000
MATCH, MISMATCH, GAP = 2, -1, -1
_SLACK = 12
_ALIGNED_AT_ONCE = 2000

_PARTING = np.ones(256, bool)
_PARTING[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _grams(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all seeds within one text, and their first words."""
    values, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for kind, shape in enumerate(SEEDS, 1):
        n = len(words) - shape[-1]
        if n > 0:
            value = np.full(n, kind, np.uint64)
            for i in shape:
                value = value * np.uint64(0x100000001B3) + words[i:n + i]
            at = np.flatnonzero(doc[:n] == doc[shape[-1]:])
            values.append(mix(value[at]))
            places.append(at)
    return np.concatenate(values), np.concatenate(places)


@dataclass
class Benchmark:
    """A block of items as word hashes, with the n-grams that seed the search.

    ``grams`` is sorted; entry i occurs at word ``place[i]`` of item ``item[i]``. ``present``
    is a bit table of the n-grams that settles most look-ups with one access.
    """

    words: np.ndarray
    starts: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    present: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Benchmark:
        parts = list(hashed_words(texts, _PARTING))
        words = np.concatenate([p.hash for p in parts] or [np.zeros(0, np.uint64)])
        doc = np.concatenate([p.doc for p in parts] or [np.zeros(0, np.int64)])
        starts = np.searchsorted(doc, np.arange(len(texts) + 1))
        grams, at = _grams(words, doc)
        return Benchmark(words, starts, *_sorted(grams, doc[at], at - starts[doc[at]]))

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Positions in ``grams`` that hold one of the seeds."""
        maybe = np.flatnonzero(self.present[grams >> np.uint64(64 - _TABLE_BITS)])
        found = np.searchsorted(self.grams, grams[maybe])
        found[found == len(self.grams)] = 0
        return maybe[self.grams[found] == grams[maybe]] if len(self.grams) else maybe[:0]


_TABLE_BITS = 22


def _sorted(grams, item, place):
    order = np.argsort(grams, kind="stable")
    present = np.zeros(1 << _TABLE_BITS, bool)
    present[grams >> np.uint64(64 - _TABLE_BITS)] = True
    return grams[order], item[order], place[order], present


def align(texts: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of many word sequences at once, and where the best ends.

    Row i of ``texts`` is aligned with row i of ``items``; both are padded with values that
    equal nothing.
    """
    slope = -GAP * np.arange(texts.shape[1], dtype=np.int32)
    score = np.zeros((len(texts), texts.shape[1] + 1), np.int32)
    best, end = np.zeros(len(texts), np.int32), np.zeros(len(texts), np.int64)
    for word in items.T:
        step = np.where(texts == word[:, None], MATCH, MISMATCH)
        row = np.maximum(np.maximum(score[:, :-1] + step, score[:, 1:] + GAP), 0)
        row = np.maximum.accumulate(row + slope, axis=1) - slope
        score[:, 1:] = row
        at = row.argmax(axis=1)
        top = row[np.arange(len(row)), at]
        better = top > best
        best[better], end[better] = top[better], at[better] + 1
    return best, end


def find_passages(texts: pa.Array, bench: Benchmark, least: float) -> list[tuple]:
    """(text, item, score, first word, last word exclusive) of the items found in each text;
    of several passages that match one item in a text, the best."""
    length = np.diff(bench.starts)
    found: dict[tuple[int, int], tuple] = {}
    for part in hashed_words(texts, _PARTING):
        grams, at = _grams(part.hash, part.doc)
        hit = bench.hits(grams)
        first = np.searchsorted(bench.grams, grams[hit], "left")
        times = np.searchsorted(bench.grams, grams[hit], "right") - first
        entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        word = np.repeat(at[hit], times)
        item, shift = bench.item[entry], word - bench.place[entry]
        doc = part.doc[word]
        regions = _joined(doc, item, shift // _SLACK, np.repeat(times <= RARE, times))
        begins = np.searchsorted(part.doc, np.arange(part.first, part.last + 1))
        for i in range(0, len(regions[0]), _ALIGNED_AT_ONCE):
            doc, item, region = (x[i:i + _ALIGNED_AT_ONCE] for x in regions)
            low = np.maximum(region * _SLACK - _SLACK, begins[doc - part.first])
            high = np.minimum(region * _SLACK + 2 * _SLACK + length[item],
                              begins[doc - part.first + 1])
            passages = _rows(part.hash, low, high, np.uint64(0))
            wanted = _rows(bench.words, bench.starts[item], bench.starts[item + 1], np.uint64(1))
            some = np.flatnonzero(_shared_words(passages, wanted, length[item])
                                  >= least * length[item])
            if not len(some):
                continue
            doc, item, low, passages, wanted = (
                x[some] for x in (doc, item, low, passages, wanted))
            score, end = align(passages, wanted)
            share = score / (MATCH * length[item])
            good = np.flatnonzero(share >= least)
            if not len(good):
                continue
            # The same alignment read backwards ends where the passage starts.
            back = _rows(part.hash, low[good], low[good] + end[good], np.uint64(0), True)
            _, size = align(back, _rows(bench.words, bench.starts[item[good]],
                                        bench.starts[item[good] + 1], np.uint64(1), True))
            for j, n in zip(good, size):
                last = int(low[j] + end[j] - begins[doc[j] - part.first])
                match = (float(share[j]), last - int(n), last)
                key = (int(doc[j]), int(item[j]))
                if key not in found or (-found[key][0], found[key][1]) > (-match[0], match[1]):
                    found[key] = match
    return [(*key, *found[key]) for key in sorted(found)]


def _joined(doc: np.ndarray, item: np.ndarray, region: np.ndarray, rare: np.ndarray) -> tuple:
    """The different (doc, item, region), in order, that hold a rare seed, or two seeds together
    with the regions beside them."""
    order = np.lexsort([region, item, doc])
    doc, item, region, rare = doc[order], item[order], region[order], rare[order]
    same = (doc[1:] == doc[:-1]) & (item[1:] == item[:-1])
    near = np.zeros(len(doc), bool)
    near[1:] = same & (region[1:] - region[:-1] <= 1)
    near[:-1] |= near[1:].copy()
    start = np.ones(len(doc), bool)
    start[1:] = ~same | (region[1:] != region[:-1])
    first = np.flatnonzero(start)
    if not len(first):
        return doc, item, region
    kept = first[np.logical_or.reduceat(rare | near, first)]
    return doc[kept], item[kept], region[kept]


def _shared_words(texts: np.ndarray, items: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many words of each item its passage holds, or a few more, never fewer: words are
    told apart by some of their bits. No alignment has more matches."""
    bits = (4 * texts.shape[1]).bit_length()
    row = np.arange(len(texts))[:, None] << bits
    mask = np.uint64((1 << bits) - 1)
    held = np.zeros(len(texts) << bits, bool)
    held[row + (texts & mask).astype(np.int64)] = True
    there = held[row + (items & mask).astype(np.int64)]
    return (there & (np.arange(items.shape[1]) < length[:, None])).sum(axis=1)


def _rows(words, low, high, pad, backwards=False):
    """Slices of ``words`` as rows of one array, filled up with ``pad``."""
    width = int((high - low).max(initial=0))
    steps = np.arange(width)
    at = high[:, None] - 1 - steps if backwards else low[:, None] + steps
    inside = steps < (high - low)[:, None]
    return np.where(inside, words[np.where(inside, at, 0)], pad)


def passage_finders(benchmark: DataFrame, item_col: str = "item_id",
                    item_text_col: str = "text", least: float = MATCHED) -> list:
    """Functions that make a column of matches from a text column, one for each block of
    the benchmark. A match is a struct (item, score, first_word, end_word)."""
    kind = benchmark.schema[item_col].dataType.simpleString()
    items = benchmark.select(F.col(item_col).alias("item"),
                             F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    words = items.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    n_blocks = 1 + int(words) // BLOCK_WORDS
    finders = []
    for i in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == i).toArrow()
        ids = block.column("item").combine_chunks()
        texts = block.column("text").combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
            ids = pa.concat_arrays(ids.chunks) if ids.num_chunks else pa.array([], ids.type)
        finders.append(_finder(Benchmark.of(texts), ids, kind, least))
    return finders


def _finder(seeds: Benchmark, ids: pa.Array, kind: str, least: float):
    @F.arrow_udf(f"array<struct<item: {kind}, score: double, first_word: bigint, "
                 "end_word: bigint>>")
    def passages(texts: pa.Array) -> pa.Array:
        found = find_passages(texts, seeds, least)
        text, item, score, first, end = (np.array(x) for x in zip(*found)) if found else (
            np.zeros(0, int),) * 5
        offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        rows = pa.StructArray.from_arrays(
            [ids.take(pa.array(item.astype(np.int64))), pa.array(score.astype(np.float64)),
             pa.array(first.astype(np.int64)), pa.array(end.astype(np.int64))],
            ["item", "score", "first_word", "end_word"])
        return pa.ListArray.from_arrays(pa.array(offsets), rows)

    return passages


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""
    kept = docs
    for passages in passage_finders(benchmark):
        kept = kept.where(F.size(passages(F.col(text_col))) == 0)
    return kept


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document that holds a benchmark item: the item, the alignment's score and the
    passage's first word and end, as word numbers in the document."""
    docs = read_table(spark, source_dir, "documents")
    found = None
    for passages in passage_finders(read_table(spark, source_dir, "benchmark")):
        part = docs.select("doc_id", F.explode(passages(F.col("text"))).alias("m")).select(
            "doc_id", F.col("m.item").alias("item_id"), "m.score", "m.first_word", "m.end_word")
        found = part if found is None else found.unionByName(part)
    return found
