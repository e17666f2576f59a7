"""Mixing documents from several sources to target weights.

The corpus is summed into cells: tokens by source, language and topic. Iterative
proportional fitting rakes the cells' weights until each margin has its target shares. A
document's chance of being kept follows from its cell's weight, and a hash of its id
decides, so a rerun or a lost executor picks the same documents.

A cell that should weigh more than it holds is kept whole; the documents' ``weight`` says
how often each would have to be repeated to meet the targets exactly. Weight times tokens,
summed over the kept documents, has the target shares in expectation.

Topics are clusters of documents by their words, relative to the mean of their language, which
is taken over all different texts. The cluster centres are fitted on a bounded sample of about
``TOPIC_ROWS`` different texts; means, sums, weights and chances cover every document.

By default each source, language and topic has a target of its own, however many there are. Up to
``LOCAL_CELLS`` cells are raked in memory and more of them as a Spark table, with the same result.
Where targets are given, values without one share the target `other`.

Odd input: a NULL source or language counts as `other`. An empty text has no tokens and the
chance of its cell. Rows that repeat an id share its fate. An empty table gives an empty
result.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.words import hashed_words, unused_name
from martkit.operators.joins import join_dimension
from martkit.session import checkpoint_dir, cut_lineage, read_table

OTHER = "other"
TOPICS = 6
TOPIC_ROWS = 4000
_PROFILE = 64
# More cells than this are raked as a table.
LOCAL_CELLS = 500_000
MARGINS = ["source", "lang", "topic"]
# Profiles are summed as whole numbers of this unit, so that sums don't depend on their order.
_UNIT = 1 << 20
# Targets are the present shares to this power: 1 keeps the mix, 0 makes all equal.
FLATTENING = 0.7
# The share of all tokens to keep.
KEPT_SHARE = 0.6

Targets = dict[str, dict[str, float]]


def _profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and its share of words in each hash bucket."""
    size, profile = np.zeros(len(texts), np.int64), np.zeros((len(texts), _PROFILE), np.float32)
    for part in hashed_words(texts):
        cell = (part.doc - part.first) * _PROFILE + (part.hash & np.uint64(_PROFILE - 1)).astype(int)
        counts = np.bincount(cell, minlength=(part.last - part.first) * _PROFILE)
        counts = counts.reshape(-1, _PROFILE)
        size[part.first:part.last] = counts.sum(axis=1)
        profile[part.first:part.last] = np.sqrt(counts / np.maximum(counts.sum(axis=1), 1)[:, None])
    return size, profile


def language_means(texts: DataFrame) -> dict[str, np.ndarray]:
    """The mean profile of each language over all different texts of ``texts`` (lang, text)."""
    def profile(batches):
        for batch in batches:
            whole = np.rint(_profiles(batch.column(2))[1] * _UNIT).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(list(whole), pa.list_(pa.int32()))],
                names=["lang", "key", "profile"])

    def add_up(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            profiles = np.asarray(batch.column(1).flatten()).reshape(-1, _PROFILE).astype(np.int64)
            codes = batch.column(0).dictionary_encode()
            which = np.asarray(codes.indices)
            for i, lang in enumerate(codes.dictionary.to_pylist()):
                own = profiles[which == i]
                sums[lang] = sums.get(lang, 0) + np.append(own.sum(axis=0), len(own))
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(total),
                                              "place": list(range(len(total))), "total": total})

    # Copies share a key and count once.
    found = (texts.select("lang", F.xxhash64("text").alias("key"), "text")
             .mapInArrow(profile, "lang string, key bigint, profile array<int>")
             .groupBy("lang", "key").agg(F.any_value("profile").alias("profile"))
             .select("lang", "profile").mapInArrow(add_up, "lang string, place bigint, total bigint")
             .groupBy("lang", "place").agg(F.sum("total").alias("total")).collect())
    totals: dict[str, np.ndarray] = {}
    for r in found:
        totals.setdefault(r["lang"], np.zeros(_PROFILE + 1))[r["place"]] = r["total"]
    return {lang: (t[:-1] / t[-1] / _UNIT).astype(np.float32) for lang, t in totals.items()}


def fit_topics(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
               topics: int = TOPICS, rows: int = TOPIC_ROWS) -> tuple[dict, np.ndarray]:
    """(mean profile by language, topic centres); the centres are from about ``rows`` texts."""
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(lang_col), F.lit(OTHER)).alias("lang"), F.col(text_col).alias("text"))
    means = language_means(texts)
    share = rows / max(1, texts.agg(F.approx_count_distinct("text")).first()[0])
    place = F.pmod(F.xxhash64("text", F.lit("topic")), F.lit(1 << 30)) / (1 << 30)
    # Copies are in or out together; once each keeps the sample small.
    texts = texts.where(place < share).distinct()

    def profile(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column(0), "profile": list(_profiles(batch.column(1))[1])})

    sample = texts.mapInArrow(profile, "lang string, profile array<float>").toArrow().to_pandas()
    if not len(sample):
        return means, np.zeros((1, _PROFILE), np.float32)
    vectors, langs = np.stack(sample["profile"].to_list()), sample["lang"].to_numpy()
    order = np.lexsort([*vectors.T, langs])
    vectors = vectors[order] - np.stack([means[lang] for lang in langs[order]])
    centres = vectors[np.linspace(0, len(vectors) - 1, min(topics, len(vectors))).astype(int)]
    for _ in range(15):
        own = _nearest(vectors, centres)
        centres = np.stack([vectors[own == i].mean(axis=0) if (own == i).any() else centres[i]
                            for i in range(len(centres))])
    return means, centres.astype(np.float32)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)


def topic_and_size(topics: tuple[dict, np.ndarray], text: str, lang: str) -> Column:
    """A struct (topic, tokens) for each document."""
    means, centres = topics
    none = np.zeros(_PROFILE, np.float32)

    @F.arrow_udf("struct<topic: string, tokens: bigint>")
    def find(texts: pa.Array, langs: pa.Array) -> pa.Array:
        size, profiles = _profiles(texts)
        codes = langs.fill_null(OTHER).dictionary_encode()
        mean = np.stack([means.get(x, none) for x in codes.dictionary.to_pylist()] or [none])
        own = _nearest(profiles - mean[np.asarray(codes.indices)], centres)
        return pa.StructArray.from_arrays(
            [pa.array([f"topic{i}" for i in range(len(centres))]).take(pa.array(own)),
             pa.array(size)], ["topic", "tokens"])

    return find(F.col(text), F.col(lang))


def rake(totals: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]],
         steps: int = 200, tolerance: float = 1e-9) -> np.ndarray:
    """Weights for cells so that ``totals * weights`` has every margin's target shares.

    A margin is (the cells' value numbers, the target share of each value). Targets of
    values that no cell has are left out.
    """
    weights = np.ones(len(totals))
    goals = []
    for value, target in margins:
        there = np.bincount(value, totals, minlength=len(target)) > 0
        goals.append((value, np.where(there, target, 0) / max(target[there].sum(), 1e-300)))
    whole = totals.sum()
    for _ in range(steps):
        most = 0.0
        for value, goal in goals:
            now = np.bincount(value, totals * weights, minlength=len(goal)) / whole
            factor = np.divide(goal, now, out=np.ones(len(goal)), where=now > 0)
            weights *= factor[value]
            most = max(most, np.abs(factor[now > 0] - 1).max(initial=0))
        if most < tolerance:
            break
    return weights


def keep_chances(totals: np.ndarray, weights: np.ndarray, share: float) -> tuple[np.ndarray, float]:
    """(chance of each cell, scale): chances are min(1, weight * scale), with the scale at
    which ``share`` of all tokens is kept in expectation."""
    want, low, high = share * totals.sum(), 0.0, 1.0
    while (totals * np.minimum(1, weights * high)).sum() < want * (1 - 1e-12) and high < 1e12:
        high *= 2
    for _ in range(100):
        scale = (low + high) / 2
        if (totals * np.minimum(1, weights * scale)).sum() < want:
            low = scale
        else:
            high = scale
    return np.minimum(1, weights * high), high


def _capped_sums(cells: DataFrame, scales: list[float]) -> list[float]:
    chance = [F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("weight") * s)) for s in scales]
    return [x or 0.0 for x in cells.agg(*chance).first()]


def rake_table(cells: DataFrame, share: float, steps: int = 50,
               tolerance: float = 1e-4) -> DataFrame:
    """``cells`` with `chance` and `weight`, as ``rake`` and ``keep_chances`` give them, by grouped
    sums over a table with the columns of MARGINS, tokens and a `goal_` column for each margin."""
    folder = f"{checkpoint_dir(cells.sparkSession).rstrip('/')}/raking-{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        # Read back from files, a table has its true size, and plans stay small in the loop.
        table.write.parquet(f"{folder}/{name}")
        return table.sparkSession.read.parquet(f"{folder}/{name}")

    cells = stored(cells.withColumn("weight", F.lit(1.0)), "start")
    whole = cells.agg(F.sum("tokens")).first()[0] or 1
    for step in range(steps):
        most = 0.0
        for m in MARGINS:
            now = F.sum(F.col("tokens") * F.col("weight")) / whole
            factor = F.when(now > 0, F.first(f"goal_{m}") / now).otherwise(1.0)
            factors = stored(cells.groupBy(F.col(m).alias("_value"))
                             .agg(factor.alias("_factor")), f"{m}-factors-{step}")
            most = max(most, factors.agg(F.max(F.abs(F.col("_factor") - 1))).first()[0] or 0.0)
            joined = join_dimension(cells, factors, [(m, "_value")], {"_factor": "_factor"},
                                    "inner")
            cells = stored(joined.withColumn("weight", F.col("weight") * F.col("_factor"))
                           .drop("_factor"), f"{m}-{step}")
        if most < tolerance:
            break
    want = share * whole
    low, high = 0.0, 1.0
    while _capped_sums(cells, [high])[0] < want * (1 - 1e-12) and high < 1e12:
        high *= 2
    for _ in range(8):  # each look narrows the range to a 50th
        scales = [low + (high - low) * i / 50 for i in range(51)]
        reached = [i for i, kept in enumerate(_capped_sums(cells, scales)) if kept >= want] or [50]
        low, high = scales[max(0, reached[0] - 1)], scales[reached[0]]
    chance = F.least(F.lit(1.0), F.col("weight") * high)
    return cells.select(*MARGINS, chance.alias("chance"),
                        F.when(chance > 0, F.col("weight") * high / chance).otherwise(0.0)
                        .alias("weight"))


def _rake_local(cells: DataFrame, share: float) -> DataFrame:
    table = cells.orderBy(*MARGINS).toArrow().to_pandas()
    totals, margins = table["tokens"].to_numpy(float), []
    for m in MARGINS:
        _, first, code = np.unique(table[m].to_numpy(), return_index=True, return_inverse=True)
        margins.append((code, table[f"goal_{m}"].to_numpy(float)[first]))
    weights, chance, scale = np.ones(len(totals)), np.ones(len(totals)), 1.0
    if totals.sum():
        weights = rake(totals, margins)
        chance, scale = keep_chances(totals, weights, share)
    found = table[MARGINS].assign(chance=chance, weight=weights * scale / np.maximum(chance, 1e-300))
    return cells.sparkSession.createDataFrame(
        pa.Table.from_pandas(found, pa.schema([(m, pa.string()) for m in MARGINS]
                                              + [("chance", pa.float64()), ("weight", pa.float64())]),
                             preserve_index=False))


def _goals(cells: DataFrame, margin: str, targets: dict[str, float] | None) -> DataFrame:
    """(value, goal): the wanted share of tokens of each value of a margin.

    Without ``targets`` they are the present shares, flattened. A value `other` without a target
    keeps its present share.
    """
    now = cells.groupBy(F.col(margin).alias("value")).agg(F.sum("tokens").alias("n"))
    if targets is None:
        part = F.when(F.col("n") > 0, F.pow("n", F.lit(FLATTENING))).otherwise(0.0)
    else:
        given = F.create_map(*[F.lit(x) for item in targets.items() for x in item])
        listed = F.col("value").isin(list(targets))
        sums = now.agg(F.sum(F.when(listed, F.col("n"))), F.sum(F.when(~listed, F.col("n")))).first()
        rest = sum(targets.values()) * (sums[1] or 0) / sums[0] if sums[0] else 1.0
        part = F.coalesce(F.try_element_at(given, "value"), F.lit(float(rest)))
    parts = cut_lineage(now.select("value", F.when(F.col("n") > 0, part).otherwise(0.0).alias("part")))
    whole = parts.agg(F.sum("part")).first()[0] or 1.0
    return parts.select("value", (F.col("part") / whole).alias("goal"))


def cell_weights(cells: DataFrame, targets: Targets | None = None, share: float = KEPT_SHARE,
                 local_cells: int = LOCAL_CELLS) -> DataFrame:
    """(source, lang, topic, chance, weight) for ``cells`` (source, lang, topic, tokens)."""
    for m in MARGINS:
        goals = _goals(cells, m, (targets or {}).get(m))
        cells = join_dimension(cells, goals, [(m, "value")], {f"goal_{m}": "goal"}, "inner")
    cells = cut_lineage(cells)
    if cells.count() <= local_cells:
        return _rake_local(cells, share)
    return rake_table(cells, share)


def mix(docs: DataFrame, targets: Targets | None = None, share: float = KEPT_SHARE,
        id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        source_col: str = "source", seed: int = 1, out_col: str = "mix",
        local_cells: int = LOCAL_CELLS) -> DataFrame:
    """``docs`` with a struct column ``out_col``: (topic, tokens, chance, weight, kept).

    ``targets`` has the wanted share of tokens by value for `source`, `lang` and `topic`;
    by default the present shares, flattened. If `other` has none, it keeps its present share.
    """
    def named(margin: str, value: Column) -> Column:
        given = (targets or {}).get(margin)
        value = F.coalesce(value, F.lit(OTHER))
        return value if given is None else F.when(value.isin(list(given)), value).otherwise(OTHER)

    found = topic_and_size(fit_topics(docs, text_col, lang_col), text_col, lang_col)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       F.col(id_col).alias("_id"), found.alias("_found"),
                       named("source", F.col(source_col)).alias("_source"),
                       named("lang", F.col(lang_col)).alias("_lang"))
    rows = rows.withColumn("_topic", named("topic", F.col("_found.topic")))
    cells = cut_lineage(rows.groupBy(*[F.col(f"_{m}").alias(m) for m in MARGINS])
                        .agg(F.sum("_found.tokens").alias("tokens")))
    weights = cut_lineage(cell_weights(cells, targets, share, local_cells))
    place = F.pmod(F.xxhash64(F.col("_id"), F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    joined = join_dimension(rows, weights, [(f"_{m}", m) for m in MARGINS],
                            {"_chance": "chance", "_weight": "weight"}, keys_from=rows.select(
                                *[f"_{m}" for m in MARGINS]))
    return joined.select("_row.*", F.struct(
        F.col("_found.topic").alias("topic"), F.col("_found.tokens").alias("tokens"),
        F.col("_chance").alias("chance"), F.col("_weight").alias("weight"),
        (place < F.col("_chance")).alias("kept")).alias(out_col))


def mixed_sample(docs: DataFrame, targets: Targets | None = None,
                 share: float = KEPT_SHARE) -> DataFrame:
    """The documents that the mix keeps, with their own columns, whatever their names."""
    found = unused_name(docs, "mix")
    return mix(docs, targets, share, out_col=found).where(f"`{found}`.kept").drop(found)


def mixing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's topic, number of tokens, chance, weight and fate in the mix."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "lang", "text")
    return mix(docs).select("doc_id", "source", "lang", "mix.*")
