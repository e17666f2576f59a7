"""Language identification by nearest centroid.

A text becomes a vector of hashed three-byte n-grams of its letters, weighted by TF-IDF and
normalised. Each language has several centroids, clustered from labelled texts, since one
language comes in many styles. A text gets the language of the centroid with the largest
cosine similarity; it is rejected when it is much farther from it than labelled texts of about its
length usually are. Some of these may be junk themselves: the usual distance is measured on texts
that the centroids were not fitted on, and small clusters make no centroid. Texts of up to about
128 letters tell too little and are never rejected for their distance.

The model is fitted on a bounded sample: about ``rows_per_language`` different labelled texts
of each language, chosen by a hash of the text; copies count once. Every text is scored, in
full.

Odd input: a NULL text and one without a letter have no language (`und`, similarity 0) and
count as rejected. Equal similarities go to the language that sorts first. Rows without a
label teach nothing; an empty training table gives a model that rejects every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.words import LOWER, blocks, text_bytes
from martkit.session import cut_lineage, read_table

UNKNOWN = "und"
FEATURES = 4096
ROWS_PER_LANGUAGE = 1000
# Texts that have their counts in memory at a time, FEATURES numbers each.
TEXTS_AT_ONCE = 256
CENTROIDS = 4
# Rejected below this share of the similarity that texts of such a length usually have: that of
# the text with a quarter of all others below it.
TOLERANCE = 0.5
USUAL = 0.25
# Clusters with less than this share of a language's texts make no centroid.
LEAST_CLUSTER = 0.1
LENGTH_CLASSES = 24
# Texts of fewer than about 2 ** this n-grams tell too little to be rejected.
SHORT_CLASS = 7

_SPACE = np.uint8(32)


def _letters_table() -> np.ndarray:
    """Letters in lower case, bytes of other scripts as they are, all else a blank."""
    table = np.full(256, _SPACE)
    letters = [*range(65, 91), *range(97, 123), *range(128, 256)]
    table[letters] = LOWER[letters]
    return table


_LETTERS = _letters_table()


def ngram_counts(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first, last, counts) for runs of texts; counts has a row of n-gram counts each."""
    data, offsets = text_bytes(texts)
    for first, last in blocks(offsets, most=TEXTS_AT_ONCE):
        size = np.diff(offsets[first:last + 1])
        block = _LETTERS[data[offsets[first]:offsets[last]]]
        doc = np.repeat(np.arange(last - first, dtype=np.int32), size)
        keep = np.ones(len(block), bool)
        keep[1:] = (block[1:] != _SPACE) | (block[:-1] != _SPACE) | (doc[1:] != doc[:-1])
        block, doc = block[keep].astype(np.uint32), doc[keep]
        grams = block[:-2] | (block[1:-1] << np.uint32(8)) | (block[2:] << np.uint32(16))
        index = (grams * np.uint32(2654435761)) >> np.uint32(20)
        within = doc[2:] == doc[:-2]
        cells = doc[2:][within].astype(np.int64) * FEATURES + index[within]
        counts = np.bincount(cells, minlength=(last - first) * FEATURES)
        yield first, last, counts.reshape(last - first, FEATURES).astype(np.float32)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(norms, 1e-12)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(counts.sum(axis=1) + 1).astype(int), LENGTH_CLASSES - 1)


@dataclass
class LanguageModel:
    """Centroids with their languages, n-gram weights and rejection limits by length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limits: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(centroid number, similarity, rejected) of each text."""
        n = len(texts)
        best, score = np.zeros(n, int), np.zeros(n)
        rejected = np.ones(n, bool)
        if not self.languages:
            return best, score, rejected
        for first, last, counts in ngram_counts(texts):
            near = _weighted(counts, self.idf) @ self.centroids.T
            top = near.argmax(axis=1)
            best[first:last] = top
            score[first:last] = np.clip(near[np.arange(len(top)), top], 0, 1)
            rejected[first:last] = score[first:last] < self.limits[top, _length_class(counts)]
        return best, score, rejected


def _cluster(vectors: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """k unit centroids by cosine k-means, started from mutually distant vectors."""
    picked = [int((vectors @ vectors.mean(axis=0)).argmax())]
    while len(picked) < min(k, len(vectors)):
        picked.append(int((vectors @ vectors[picked].T).max(axis=1).argmin()))
    centroids = vectors[picked]
    for _ in range(steps):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[own == i].sum(axis=0) if (own == i).any() else centroids[i]
                         for i in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    sizes = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[sizes >= min(LEAST_CLUSTER * len(vectors), sizes.max())]


def _limits(vectors: np.ndarray, counts: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The smallest accepted similarity for each length class, from texts of the language."""
    near, size = (vectors @ centroids.T).max(axis=1), _length_class(counts)
    seen = np.unique(size)
    usual = [np.quantile(near[size == s], USUAL) for s in seen]
    limits = TOLERANCE * np.interp(np.arange(LENGTH_CLASSES), seen, usual)
    limits[:SHORT_CLASS] = 0
    return limits


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       rows_per_language: int = ROWS_PER_LANGUAGE,
                       centroids: int = CENTROIDS) -> LanguageModel:
    """A model of the languages that label ``docs``."""
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    # Copies share a place, so they are in or out together; once each is enough.
    sample = cut_lineage(labelled.join(F.broadcast(sizes), "lang")
                         .where(place * F.col("texts") < rows_per_language)
                         .select("lang", "text").distinct()
                         .select("lang", F.lower("text").alias("text")).repartition("lang"))

    def gram_documents(batches):
        total, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for _, _, counts in ngram_counts(batch.column(0)):
                total += (counts > 0).sum(axis=0)
                rows += len(counts)
        yield pa.RecordBatch.from_pydict({"found": [total], "n": [rows]})

    parts = sample.select("text").mapInArrow(gram_documents,
                                             "found array<bigint>, n bigint").collect()
    found = sum((np.array(r["found"]) for r in parts), np.zeros(FEATURES))
    idf = np.log((1 + sum(r["n"] for r in parts)) / (1 + found)).astype(np.float32) + 0.1

    def centroids_of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("text")
        counts = np.concatenate([c for _, _, c in ngram_counts(pa.array(rows["text"]))])
        vectors = _weighted(counts, idf)
        # Every fourth text only measures distances, where there are enough.
        fitted = np.arange(len(rows)) % 4 > 0 if len(rows) >= 8 else np.ones(len(rows), bool)
        held = ~fitted if len(rows) >= 8 else fitted
        means = _cluster(vectors[fitted], centroids)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(means),
                             "limits": [_limits(vectors[held], counts[held], means)] * len(means)})

    found = sorted(sample.groupBy("lang").applyInPandas(
        centroids_of, "lang string, centroid array<float>, limits array<double>").collect())
    return LanguageModel(
        idf, np.array([r["centroid"] for r in found], np.float32).reshape(-1, FEATURES),
        [r["lang"] for r in found],
        np.array([r["limits"] for r in found]).reshape(-1, LENGTH_CLASSES))


def language(model: LanguageModel, text: Column | str) -> Column:
    """A struct (lang, similarity, rejected) for each text."""
    names = [*model.languages, UNKNOWN]

    @F.arrow_udf("struct<lang: string, similarity: double, rejected: boolean>")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        best, score, rejected = model.predict(texts)
        none = ~np.asarray(has_letter.fill_null(False), bool)
        if not model.languages:
            none[:] = True
        best = np.where(none, len(names) - 1, best)
        return pa.StructArray.from_arrays(
            [pa.array(names).take(pa.array(best)), pa.array(np.where(none, 0.0, score)),
             pa.array(rejected | none)], ["lang", "similarity", "rejected"])

    text = F.col(text) if isinstance(text, str) else text
    return predict(F.lower(text), text.rlike(r"\p{L}"))


def keep_known_languages(docs: DataFrame, model: LanguageModel,
                         text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose language is rejected."""
    return docs.where(~language(model, text_col)["rejected"])


def _held_out(id_col: str) -> Column:
    """A fifth of all documents, by their id, that teaches nothing."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def predict_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its predicted language and similarity, learned from the
    labelled documents that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_language_model(docs.where(~_held_out("doc_id")))
    found = docs.select("doc_id", _held_out("doc_id").alias("held_out"),
                        language(model, "text").alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"),
                        F.col("p.similarity").alias("score"), "p.rejected")
