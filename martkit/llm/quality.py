"""A quality classifier for texts: logistic regression on hashed word n-grams.

Features are words, pairs of neighbouring words and runs of punctuation, hashed into a
fixed number of weights. The weights are trained online with follow-the-regularised-leader
updates (FTRL-Proximal), which keep rare features at zero. A text's score is one sparse dot
product.

Training reads a bounded sample of labelled texts: at most about ``training_rows``, chosen
by a hash of the id, in hash order. Every text is scored, in full.

Odd input: a NULL text counts as empty; an empty text scores by the intercept alone. Labels
without a text, texts without a label and NULL labels teach nothing. Without any label
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.words import hashed_words, mix
from martkit.session import read_table

WEIGHT_BITS = 18
TRAINING_ROWS = 12_000
ACCEPTED = 0.7

_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BLANKS = np.zeros(256, bool)
_BLANKS[:33] = True
# The feature of every pair of equal words: which word is repeated doesn't matter.
_REPEATED = np.uint64(0x5DEECE66D1234567)
_NOT_WORD, _NOT_MARK = ~_WORD_BYTES, _WORD_BYTES | _BLANKS


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, text number, feature) for runs of texts, features in no order."""
    shift = np.uint64(64 - WEIGHT_BITS)
    runs = zip(hashed_words(texts, _NOT_WORD, lower=False),
               hashed_words(texts, _NOT_MARK, lower=False))
    for words, marks in runs:
        same = words.doc[1:] == words.doc[:-1]
        pairs = mix(words.hash[:-1] * np.uint64(3) + words.hash[1:])
        pairs[words.hash[:-1] == words.hash[1:]] = _REPEATED
        pairs = pairs[same]
        features = np.concatenate([words.hash, pairs, marks.hash]) >> shift
        docs = np.concatenate([words.doc, words.doc[1:][same], marks.doc])
        yield words.first, words.last, docs, features.astype(np.int64)


class FollowTheLeader:
    """Logistic regression with FTRL-Proximal updates; the last weight is the intercept."""

    def __init__(self, size: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02,
                 l2: float = 0.5):
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        rate = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / rate)

    def learn(self, features: np.ndarray, label: int) -> None:
        at, times = np.unique(features, return_counts=True)
        at = np.append(at, len(self.z) - 1)
        values = np.append(times / np.sqrt(max(1, len(features))), 1.0)
        weights = self.weights(at)
        slope = (_logistic(weights @ values) - label) * values
        sigma = (np.sqrt(self.n[at] + slope ** 2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += slope - sigma * weights
        self.n[at] += slope ** 2


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from the texts of ``docs`` that ``labels`` marks 0 or 1."""
    place = F.xxhash64(F.col("id"), F.lit("quality"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1))
    share = training_rows / max(1, known.count())
    picked = known.where(F.pmod(place, F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = (texts.where(F.col("text").isNotNull()).join(F.broadcast(picked), "id")
              .select("text", "label", place.alias("place"))
              .repartition(1).sortWithinPartitions("place", "text"))

    def learn(batches):
        model = FollowTheLeader(1 << WEIGHT_BITS)
        for batch in batches:
            known = np.asarray(batch.column(1))
            for first, last, doc, features in text_features(batch.column(0)):
                order = np.argsort(doc, kind="stable")
                features = features[order]
                ends = np.searchsorted(doc[order], np.arange(first, last + 1))
                for i in range(first, last):
                    model.learn(features[ends[i - first]:ends[i - first + 1]], int(known[i]))
        yield pa.RecordBatch.from_pydict(
            {"weights": pa.array([model.weights().astype(np.float32)], pa.list_(pa.float32()))})

    found = sample.select("text", "label").mapInArrow(learn, "weights array<float>").collect()
    return np.array(found[0]["weights"] if found else np.zeros((1 << WEIGHT_BITS) + 1),
                    np.float32)


def quality_score(weights: np.ndarray, text: Column | str) -> Column:
    """The probability, by the trained weights, that a text is good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for first, last, doc, features in text_features(texts):
            doc = doc - first
            size = np.bincount(doc, minlength=last - first)
            dot = np.bincount(doc, weights[features], minlength=last - first)
            out[first:last] = dot / np.sqrt(np.maximum(size, 1))
        return pa.array(_logistic(out + weights[-1]))

    return score(F.col(text) if isinstance(text, str) else text)


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score; the documents held out by id teach nothing."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    weights = train_quality(docs.where(~held_out),
                            read_table(spark, source_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality_score(weights, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
