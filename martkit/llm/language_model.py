"""Scoring texts with an n-gram language model held in a log-frequency Bloom filter.

Counting covers every training text: tasks count the words and pairs of neighbouring words
of their texts, and the counts are summed by hash segment. Counts are then quantised to
powers of two. A segment of the filter stores an n-gram of level q as q keys, (n-gram, 1) to
(n-gram, q), so a count is read by probing for keys until one is missing. The segments are
small and built in parallel, and broadcast to the workers. A pair's
probability mixes its relative frequency with that of its second word.

Every n-gram is stored, in about two bytes, so the filter grows with the corpus. The segments
of pairs are broadcast in blocks of about ``BLOCK_BYTES``, and the texts are scored in one pass
for each block: a pass adds the chances of the pairs in its block.

Beside the model, texts get an exact add-one score from the words' true counts. Frequent
words' counts are sent to the workers, at most ``FREQUENT_WORDS`` of them; all other words
are joined with the table of counts.

A text's last token is an end mark. A-Z count as a-z. Odd input: a NULL text counts as empty
and has the end mark only. Rows that repeat an id are scored each on its own. Without
training texts all words are unknown.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.words import Words, hashed_words, mix
from martkit.session import cut_lineage, read_table

END = np.uint64(0x2545F4914F6CDD1D)
FREQUENT_WORDS = 1_000_000
BLOCK_BYTES = 256 << 20
# Text bytes for each segment of the filter; a segment is built by one call.
SEGMENT_TEXT_BYTES = 4 << 20
BITS_PER_KEY = 10
PROBES = 4
PAIR_SHARE = 0.4
# Counts are kept in a task until so many distinct n-grams are held.
_HELD = 4_000_000


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of the tokens: each text's words, then its end mark."""
    texts = np.arange(words.first, words.last)
    at = np.searchsorted(words.doc, texts, "right")
    return np.insert(words.doc, at, texts), np.insert(words.hash, at, END)


def pairs_of(doc: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring tokens of one text, and the second token's position."""
    at = np.flatnonzero(doc[1:] == doc[:-1]) + 1
    return mix(tokens[at - 1] * np.uint64(0x9E3779B97F4A7C15) + tokens[at]), at


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _segment_rows(kind: int, keys: np.ndarray, counts: np.ndarray, segments: int):
    """A record batch with one row (segment, kind, keys, counts) for each segment."""
    segment = (keys % np.uint64(segments)).astype(np.int32)
    order = np.argsort(segment, kind="stable")
    ends = np.searchsorted(segment[order], np.arange(segments + 1))
    there = np.flatnonzero(np.diff(ends))
    offsets = pa.array(np.append(ends[there], len(keys)).astype(np.int32))
    return pa.RecordBatch.from_pydict({
        "segment": pa.array(there.astype(np.int32)),
        "kind": pa.array(np.full(len(there), kind, np.int32)),
        "keys": pa.ListArray.from_arrays(offsets, pa.array(keys[order].view(np.int64))),
        "counts": pa.ListArray.from_arrays(offsets, pa.array(counts[order].astype(np.int32)))})


def count_ngrams(docs: DataFrame, text_col: str, segments: int) -> DataFrame:
    """(segment, kind, keys, counts): n-gram counts of parts of the corpus; kind 1 are words
    and 2 pairs. An n-gram is in one segment, but in several rows of it."""

    def count(batches):
        held = {1: ([], []), 2: ([], [])}
        size = 0
        for batch in batches:
            for words in hashed_words(batch.column(0)):
                doc, tokens = with_ends(words)
                for kind, found in ((1, tokens), (2, pairs_of(doc, tokens)[0])):
                    keys, counts = np.unique(found, return_counts=True)
                    held[kind][0].append(keys)
                    held[kind][1].append(counts)
                    size += len(keys)
                if size > _HELD:
                    for kind in held:
                        yield _segment_rows(kind, *_summed(*held[kind]), segments)
                    held, size = {1: ([], []), 2: ([], [])}, 0
        for kind in held:
            if held[kind][0]:
                yield _segment_rows(kind, *_summed(*held[kind]), segments)

    return docs.select(text_col).mapInArrow(
        count, "segment int, kind int, keys array<bigint>, counts array<int>")


def _level(counts: np.ndarray) -> np.ndarray:
    """The quantised count: 1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts.astype(float))[1].astype(np.int64)


def _places(keys: np.ndarray, level: int, probe: int, bits: np.ndarray | int) -> np.ndarray:
    salt = (level * PROBES + probe + 1) * 0xA0761D6478BD642F % (1 << 64)
    value = mix(keys + np.uint64(salt))
    return ((value >> np.uint64(32)) * np.asarray(bits, np.uint64)) >> np.uint64(32)


def build_segment(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The bytes of a filter segment that holds each key with its level."""
    bits = max(64, int(levels.sum()) * BITS_PER_KEY)
    table = np.zeros(bits, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        there = keys[levels >= level]
        for probe in range(PROBES):
            table[_places(there, level, probe, bits)] = True
    return np.packbits(table, bitorder="little")


@dataclass
class CountFilter:
    """Segments one after the other, with their first bytes and sizes; those that are not
    there have size 0."""

    data: np.ndarray
    first: np.ndarray
    bits: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The stored level of each key, 0 if absent, by probing level after level."""
        out = np.zeros(len(keys), np.int64)
        open_, level = np.arange(len(keys)), 0
        segment = (keys % np.uint64(max(1, len(self.bits)))).astype(np.int64)
        open_ = open_[self.bits[segment] > 0] if len(self.bits) else open_
        while len(open_) and len(self.bits):
            level += 1
            for probe in range(PROBES):
                own = segment[open_]
                place = _places(keys[open_], level, probe, self.bits[own])
                byte = self.data[self.first[own] + (place >> np.uint64(3)).astype(np.int64)]
                open_ = open_[(byte >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            out[open_] = level
        return out


def _least(levels: np.ndarray) -> np.ndarray:
    """The smallest count of a level. Probabilities are made of these, divided by sums that are no
    smaller than the true ones, so those of all words that may follow never exceed 1."""
    return np.where(levels == 0, 0.0, 2.0 ** (levels - 1.0))


def _most(levels: np.ndarray) -> np.ndarray:
    """The largest count of a level."""
    return 2.0 ** levels - 1


@dataclass
class NgramModel:
    """The words' filter, the stored segments of the pairs' filter and the blocks they are
    sent in, exact counts of the frequent words, and the table of all words' counts."""

    filter: CountFilter
    segments: DataFrame
    blocks: list[tuple[int, int]]
    n_segments: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    tokens: int
    distinct: int
    words: DataFrame


def train_ngrams(docs: DataFrame, text_col: str = "text") -> NgramModel:
    """Count all n-grams of ``docs`` and build the filter."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    segments = 1 + int(size) // SEGMENT_TEXT_BYTES

    def total(key: tuple, table: pa.Table) -> pa.Table:
        column = lambda c: table.column(c).combine_chunks()
        keys, counts = _summed([np.asarray(_flat(column("keys"))).view(np.uint64)],
                               [np.asarray(_flat(column("counts"))).astype(np.int64)])
        histogram = np.bincount(_level(counts), minlength=64)
        levels = _level(counts)
        bits = build_segment(keys, levels)
        if key[1].as_py() == 2:  # only the words' own counts are read later
            keys, counts = keys[:0], counts[:0]
        return pa.Table.from_pydict({
            "segment": pa.array([key[0].as_py()], pa.int32()),
            "kind": pa.array([key[1].as_py()], pa.int32()),
            "keys": pa.array([keys.view(np.int64)], pa.list_(pa.int64())),
            "counts": pa.array([counts], pa.list_(pa.int64())),
            "by_level": pa.array([histogram], pa.list_(pa.int64())),
            "size": pa.array([max(64, int(levels.sum()) * BITS_PER_KEY)], pa.int64()),
            "bits": pa.array([bits.tobytes()], pa.binary())})

    counted = cut_lineage(
        count_ngrams(docs, text_col, segments).groupBy("segment", "kind").applyInArrow(
            total, "segment int, kind int, keys array<bigint>, counts array<bigint>, "
                   "by_level array<bigint>, size bigint, bits binary"))
    by_level = {1: np.zeros(64, np.int64), 2: np.zeros(64, np.int64)}
    for r in (counted.select("kind", F.posexplode("by_level").alias("level", "n"))
              .groupBy("kind", "level").agg(F.sum("n")).collect()):
        by_level[r[0]][r[1]] = r[2]
    words = (counted.where("kind = 1")
             .select(F.explode(F.arrays_zip("keys", "counts")).alias("w"))
             .select(F.col("w.keys").alias("word"), F.col("w.counts").alias("n")))
    tokens = words.agg(F.sum("n")).first()[0] or 0
    # The smallest power of two above which few enough words are left.
    above = np.cumsum(by_level[1][::-1])[::-1]
    least_word = 2 ** max(0, int(np.argmax(above <= FREQUENT_WORDS)) - 1)
    frequent = words.where(F.col("n") >= least_word).toArrow().to_pandas().sort_values("word")
    keys = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    pairs = counted.where("kind = 2").select("segment", "size", "bits")
    return NgramModel(_fetch(counted.where("kind = 1"), segments), pairs,
                      _blocks(pairs, segments), segments, keys[order],
                      frequent["n"].to_numpy(np.int64)[order], int(tokens),
                      int(by_level[1].sum()), words)


def _flat(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten()


def _blocks(pairs: DataFrame, segments: int) -> list[tuple[int, int]]:
    """Runs (first, last exclusive) of segments that take about ``BLOCK_BYTES`` each."""
    sizes = np.zeros(segments, np.int64)
    for r in pairs.select("segment", "size").collect():
        sizes[r[0]] = r[1] // 8
    block = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), segments]
    return list(zip(edges[:-1], edges[1:]))


def _fetch(stored: DataFrame, segments: int) -> CountFilter:
    """A filter of the stored segments, out of ``segments`` in all."""
    parts = stored.select("segment", "size", "bits").toArrow().sort_by("segment")
    sizes = np.zeros(segments, np.int64)
    sizes[parts["segment"].to_numpy()] = parts["size"].to_numpy()
    data = np.frombuffer(b"".join(x.as_py() for x in parts["bits"]), np.uint8)
    bytes_ = (sizes + 7) // 8
    return CountFilter(data, np.cumsum(bytes_) - bytes_, sizes)


def _scorer(spark: SparkSession, model: NgramModel, block: tuple[int, int], first: bool):
    """A function that scores a text column by the pairs of one block, and what it sends to the
    workers. The first block's also counts the words and scores each text's first one."""
    held = model.segments.where(F.col("segment").between(block[0], block[1] - 1))
    shared = spark.sparkContext.broadcast((model.filter, _fetch(held, model.n_segments),
                                           model.frequent, model.frequent_counts))
    whole = model.tokens + model.distinct + 1.0
    segments = np.uint64(model.n_segments)

    @F.arrow_udf("struct<tokens: bigint, known: bigint, base: double, score: double, "
                 "others: array<bigint>>")
    def score(texts: pa.Array) -> pa.Array:
        counts, pairs, frequent, frequent_counts = shared.value
        size = len(texts)
        tokens, known = np.zeros(size, np.int64), np.zeros(size, np.int64)
        base, total, others, ends = np.zeros(size), np.zeros(size), [], np.zeros(size + 1, np.int32)
        for words in hashed_words(texts):
            doc, token = with_ends(words)
            distinct, which = np.unique(token, return_inverse=True)
            at = np.minimum(np.searchsorted(frequent, distinct), max(0, len(frequent) - 1))
            exact = frequent[at] == distinct if len(frequent) else np.zeros(len(distinct), bool)
            n_of = np.where(exact, frequent_counts[at] if len(frequent) else 0, 0).astype(float)
            rare = np.flatnonzero(~exact)
            near = n_of.copy()
            most = n_of.copy()
            levels = counts.levels(distinct[rare])
            near[rare], most[rare] = _least(levels), _most(levels)
            exact, n_of, near, most = exact[which], n_of[which], near[which], most[which]
            pair, second = pairs_of(doc, token)
            single = (near + 1) / whole
            chance = single.copy()
            pair, back = np.unique(pair, return_inverse=True)
            together = _least(pairs.levels(pair))[back]
            segment = (pair % segments).astype(np.int64)
            own = np.full(len(token), first)
            own[second] = ((segment >= block[0]) & (segment < block[1]))[back]
            before = np.maximum(most[second - 1], together)
            chance[second] = np.where(
                near[second - 1] > 0,
                PAIR_SHARE * together / np.maximum(before, 1) + (1 - PAIR_SHARE) * single[second],
                single[second])
            part, low = slice(words.first, words.last), words.last - words.first
            sums = lambda x: np.bincount(doc - words.first, x, minlength=low)
            tokens[part], known[part] = sums(None), sums(exact.astype(float))
            base[part] = sums(np.where(exact, np.log10((n_of + 1) / whole), 0))
            total[part] = sums(np.where(own, np.log10(chance), 0))
            exact |= not first
            others.append(token[~exact])
            ends[words.first + 1:words.last + 1] = np.cumsum(sums((~exact).astype(float))) \
                + ends[words.first]
        flat = np.concatenate(others or [np.zeros(0, np.uint64)]).view(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(tokens), pa.array(known), pa.array(base), pa.array(total),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
            ["tokens", "known", "base", "score", "others"])

    return score, shared


def score_texts(docs: DataFrame, model: NgramModel, id_cols: list[str],
                text_col: str = "text") -> DataFrame:
    """``id_cols`` of every row with n_tokens, n_known, base_score (exact add-one score) and
    score (the model's), both as log10 probabilities of the whole text."""
    whole = model.tokens + model.distinct + 1.0
    rows = docs.select(*id_cols, F.col(text_col).alias("_text"),
                       F.monotonically_increasing_id().alias("row"))
    passes = []
    for i, block in enumerate(model.blocks):
        score, shared = _scorer(docs.sparkSession, model, block, i == 0)
        if i == 0:
            # Later passes read the texts from here, with the same row numbers.
            text = ["_text"] if len(model.blocks) > 1 else []
            rows = cut_lineage(rows.select(*id_cols, "row", *text, score("_text").alias("s")))
        else:
            passes.append(cut_lineage(rows.select("row", score("_text")["score"].alias("more"))))
        shared.unpersist()
    rows = rows.drop("_text")
    if passes:
        more = functools.reduce(DataFrame.unionByName, passes)
        rows = rows.join(more.groupBy("row").agg(F.sum("more").alias("more")), "row")
    else:
        rows = rows.withColumn("more", F.lit(0.0))
    rest = (rows.select("row", F.explode("s.others").alias("word"))
            .groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
            .join(model.words, "word", "left")
            .select("row", F.when(F.col("n").isNotNull(), F.col("times")).alias("known"),
                    (F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(whole)))
                    .alias("base"))
            .groupBy("row").agg(F.sum("known").alias("known"), F.sum("base").alias("base")))
    return rows.join(rest, "row", "left").select(
        *id_cols, F.col("s.tokens").alias("n_tokens"),
        (F.col("s.known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("s.base") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("s.score") + F.col("more")).alias("score"))


def _held_out(id_col: str) -> Column:
    """A seventh of all documents, by their id, that the model doesn't learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability under a model of the documents not held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train_ngrams(docs.where(~_held_out("doc_id")))
    scored = score_texts(docs, model, ["doc_id"])
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score",
                         "score")
