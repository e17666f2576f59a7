"""Hard negatives for contrastive training, found through one-bit vector codes.

A vector's hard negatives for a positive example are the rows of other labels that are nearly as
close to it as the positive is, but not closer than a given share. Closeness is the inner product
of vectors whose components are whole numbers, so that scores and ties are exact.

Every vector is rotated and stored as one sign bit per dimension, together with how well these
signs align with it. The bits give an estimate of each inner product by counting set bits, and the
alignment bounds its error by the Cauchy-Schwarz inequality. Only vectors whose interval reaches
into the wanted range, and above the best ones found so far, are scored in whole numbers. No
vector is lost by this: the interval holds the true score.

Anchors are compared with all rows, a fixed number of them at a time, so time grows with anchors
times rows, and memory does not.

Odd input: rows without a label, and vectors that are NULL or hold a NULL or a value that is not
finite, take no part. Vectors of different lengths are not compared. Zero vectors score 0. Rows
that repeat an id are candidates each on its own, but not for each other; as an anchor the id
counts once. Equal scores go to the smaller id. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.ordering import dense_ids
from martkit.session import checkpoint_dir, cut_lineage

SCALE = 256
N_POSITIVES = 5
N_NEGATIVES = 10
# Percent of the positive's score that a negative's score lies between.
SCORE_RANGE = (30, 90)
# Bytes of anchor vectors that are compared with all rows in one pass.
PASS_BYTES = 16 << 20
# Bits per component of an anchor while inner products are estimated.
QUERY_BITS = 8
# Relative allowance for rounding in estimates.
ROUNDING = 1e-9

_CODED = "id bigint, label int, vector array<bigint>, code binary, aligned double, rest double"
_FOUND = "anchor_id bigint, slot int, id bigint, score bigint"


@lru_cache(maxsize=8)
def rotation(length: int) -> np.ndarray:
    """A fixed random rotation of vectors with ``length`` components."""
    return np.linalg.qr(np.random.default_rng(13).normal(size=(length, length)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words, filled up with zeros."""
    packed = np.packbits(bits, axis=-1)
    wide = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    wide[..., :packed.shape[-1]] = packed
    return wide.view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, alignment, rest) of the rows of ``vectors``.

    alignment is the inner product with the code's unit vector, rest the length of what is left
    of the vector without that part.
    """
    turned = vectors.astype(float) @ rotation(vectors.shape[1])
    aligned = np.abs(turned).sum(axis=1) / np.sqrt(max(1, vectors.shape[1]))
    rest = np.sqrt(np.maximum((turned ** 2).sum(axis=1) - aligned ** 2, 0))
    return _packed(turned >= 0), aligned, rest


class ScoreBounds:
    """Bounds of one vector's inner products with encoded vectors."""

    def __init__(self, vector: np.ndarray):
        turned = vector.astype(float) @ rotation(len(vector))
        self.n = len(vector)
        self.low = turned.min(initial=0)
        self.step = (turned.max(initial=0) - self.low) / ((1 << QUERY_BITS) - 1) or 1.0
        levels = np.rint((turned - self.low) / self.step).astype(np.int64)
        self.planes = _packed(np.stack([levels >> b & 1 for b in range(QUERY_BITS)])
                              .astype(np.uint8))
        self.level_sum = levels.sum()
        lost = turned - (self.low + self.step * levels)
        self.lost = min(np.abs(lost).sum() / np.sqrt(max(1, self.n)), np.sqrt((lost ** 2).sum()))
        self.length = np.sqrt((turned ** 2).sum())

    def __call__(self, codes: np.ndarray, aligned: np.ndarray,
                 rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        weighed = sum(np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << b
                      for b, plane in enumerate(self.planes))
        # Inner product of the rotated vector with each code's unit vector.
        along = (self.low * (2 * ones - self.n) + self.step * (2 * weighed - self.level_sum)
                 ) / np.sqrt(max(1, self.n))
        sure = np.maximum(np.abs(along) - self.lost, 0)
        across = np.sqrt(np.maximum(self.length ** 2 - sure ** 2, 0))
        error = (aligned * self.lost + across * rest
                 + ROUNDING * self.length * (aligned + rest) + ROUNDING)
        return aligned * along - error, aligned * along + error


def whole_products(vectors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; results beyond 64 bits are cut to that range."""
    largest = (float(np.abs(vectors.astype(float)).max(initial=0))
               * float(np.abs(vector.astype(float)).max(initial=0)) * max(1, len(vector)))
    if largest < 1 << 53:
        return (vectors.astype(float) @ vector.astype(float)).astype(np.int64)
    exact = vectors.astype(object) @ vector.astype(object)
    limit = (1 << 63) - 1
    return np.array([min(max(int(s), -limit), limit) for s in exact], np.int64)


@dataclass
class Range:
    """The best ``k`` scores from ``low`` to ``high``, both included."""

    slot: int
    low: float
    high: float
    k: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def least(self) -> float:
        """The smallest score that may still count."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.k else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least()) & (scores <= self.high)
        if fits.any():
            scores = np.concatenate([self.scores, scores[fits]])
            ids = np.concatenate([self.ids, ids[fits]])
            best = np.lexsort([ids, -scores])[:self.k]
            self.scores, self.ids = scores[best], ids[best]


@dataclass
class Anchor:
    id: int
    label: int
    vector: np.ndarray
    # (slot, lowest and highest score): one range for each positive, or one for all scores.
    ranges: list[tuple[int, float, float]]


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, vectors) of a batch for each length of vectors in it."""
    vectors = batch.column("vector")
    lengths = np.asarray(vectors.value_lengths())
    flat = np.asarray(vectors.flatten())
    ends = np.cumsum(lengths)
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield rows, flat[(ends[rows] - n)[:, None] + np.arange(n)]


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, vectors in _matrices(batch):
            codes, aligned, rest = encode(vectors)
            part = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("label"), part.column("vector"),
                 pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(aligned),
                 pa.array(rest)], names=["id", "label", "vector", "code", "aligned", "rest"])


def coded_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label") -> DataFrame:
    """(id, label, vector, code, aligned, rest) of the rows that take part."""
    whole = F.transform(vector_col,
                        lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("bigint"))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
            .select(F.col(id_col).cast("bigint").alias("id"),
                    F.col(label_col).cast("int").alias("label"), whole.alias("vector"))
            .mapInArrow(_encode_batches, _CODED))


def best_scores(anchors, same_label: bool, k: int) -> Callable:
    """Find, in the rows of one task, the ``k`` best of each range of the broadcast ``anchors``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        todo = [(a, ScoreBounds(a.vector), [Range(*r, k) for r in a.ranges])
                for a in anchors.value]
        for batch in batches:
            ids, labels = np.asarray(batch.column("id")), np.asarray(batch.column("label"))
            aligned, rest = np.asarray(batch.column("aligned")), np.asarray(batch.column("rest"))
            codes = batch.column("code")
            for rows, vectors in _matrices(batch):
                words = np.frombuffer(b"".join(codes.take(pa.array(rows)).to_pylist()),
                                      np.uint64).reshape(len(rows), -1)
                for anchor, bounds, ranges in todo:
                    if len(anchor.vector) != vectors.shape[1] or not ranges:
                        continue
                    low, high = bounds(words, aligned[rows], rest[rows])
                    may = ((high >= min(r.least() for r in ranges))
                           & (low <= max(r.high for r in ranges))
                           & ((labels[rows] == anchor.label) == same_label)
                           & (ids[rows] != anchor.id))
                    if may.any():
                        scores = whole_products(vectors[may], anchor.vector)
                        for r in ranges:
                            r.add(scores, ids[rows[may]])
        for anchor, _, ranges in todo:
            for r in ranges:
                if n := len(r.ids):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, anchor.id)), pa.array(np.full(n, r.slot, np.int32)),
                         pa.array(r.ids), pa.array(r.scores)],
                        names=["anchor_id", "slot", "id", "score"])
    return scan


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label",
                   positives: int = N_POSITIVES, negatives: int = N_NEGATIVES,
                   score_range: tuple[int, int] = SCORE_RANGE,
                   pass_bytes: int = PASS_BYTES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` rows of its label with the highest scores. For
    each of them come the ``negatives`` best rows of other labels whose score is between the two
    percentages ``score_range`` of the positive's score. ``is_anchor`` is a condition on the
    columns of ``rows``.
    """
    spark = rows.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/hard-negatives-{uuid.uuid4().hex}"
    coded = cut_lineage(coded_vectors(rows, id_col, vector_col, label_col))
    chosen = rows.where(is_anchor).select(F.col(id_col).cast("bigint").alias("id")).distinct()
    anchors = (coded.join(chosen, "id", "left_semi").groupBy("id")
               .agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("id", "row.label", "row.vector"))
    anchors = dense_ids(anchors, ["id"], id_col="place")
    n, longest = anchors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    step = max(1, pass_bytes // (8 * max(1, longest or 1)))
    schema = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
              "positive_score bigint, negative_score bigint")
    if not n:
        return spark.createDataFrame([], schema)
    for first in range(1, n + 1, step):
        part = anchors.where(F.col("place").between(first, first + step - 1)).toArrow()
        group = [Anchor(i, label, np.array(vector, np.int64), [(0, -np.inf, np.inf)])
                 for i, label, vector in zip(*[part.column(c).to_pylist()
                                               for c in ("id", "label", "vector")])]
        sent = spark.sparkContext.broadcast(group)
        near = _ranked(coded.mapInArrow(best_scores(sent, True, positives), _FOUND),
                       positives).toArrow().to_pylist()
        sent.unpersist()
        for anchor in group:
            anchor.ranges = []
        by_id = {anchor.id: anchor for anchor in group}
        for p in near:
            # Whole numbers within the range, from products that may exceed 64 bits.
            low, high = (share * p["score"] for share in score_range)
            by_id[p["anchor_id"]].ranges.append((p["rank"], -(-low // 100), high // 100))
        sent = spark.sparkContext.broadcast(group)
        found = _ranked(coded.mapInArrow(best_scores(sent, False, negatives), _FOUND), negatives)
        chosen_positives = spark.createDataFrame(
            pa.Table.from_pylist(near, pa.schema([
                ("anchor_id", pa.int64()), ("rank", pa.int32()), ("id", pa.int64()),
                ("score", pa.int64())]))).select(
            "anchor_id", F.col("rank").alias("slot"), F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"))
        (found.join(chosen_positives, ["anchor_id", "slot"])
         .select("anchor_id", "positive_id", F.col("rank").cast("int"),
                 F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score"))
         .write.mode("append").parquet(folder))
        sent.unpersist()
    return spark.read.schema(schema).parquet(folder)
