"""License notices in texts, by diagonal voting of word n-grams.

Each license has templates: phrases that state it. Hashes of all runs of k words of every
text are joined with the templates' runs. Every hit votes for a diagonal, the text position
minus the template position, so the words of one copy of a template gather on one diagonal.
Inserted or dropped words shift a copy to a neighbouring diagonal; neighbours are merged.
A merged span is verified by the share of the template's runs that it holds, and it must hold the
words that name the license, so that the phrase of one license doesn't pass for another's.

All steps are DataFrame expressions. Templates are few and fixed, so their side of the join
is broadcast. Words are runs of letters and digits; case doesn't matter.

Odd input: NULL and empty texts have no words and no spans. Repeated rows each get the
spans. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.session import cut_lineage, read_table

RUN_WORDS = 2
# A copy holds this share of its template's runs at least; short phrases must be whole.
VERIFIED = 0.7
# Diagonals up to this far apart belong to one copy.
NEIGHBOURS = 3

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A phrase that states a license; ``whole`` phrases count only word for word.

    Others may differ in some words, but not in those of ``names``.
    """

    label: str
    phrase: str
    whole: bool = False
    names: str = ""


BASE_TEMPLATES = (
    Template("cc-by", "cc by", whole=True),
    Template("gpl", "general public license", whole=True),
    Template("reserved", "all rights reserved", whole=True),
)
MORE_TEMPLATES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", names="apache"),
    Template("mit", "released under the mit license", names="mit"),
    Template("mit", "licensed under the mit license", names="mit"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a "
                    "copy of this software and associated documentation files", names="permission granted"),
    Template("bsd", "redistribution and use in source and binary forms with or without "
                    "modification are permitted provided that the following conditions are met",
             names="redistribution permitted"),
    Template("mpl", "subject to the terms of the mozilla public license", names="mozilla"),
    Template("lgpl", "gnu lesser general public license", names="lesser"),
    Template("cc-by", "licensed under a creative commons attribution",
             names="creative commons attribution"),
    Template("public-domain", "released into the public domain", names="public domain"),
)
TEMPLATES = BASE_TEMPLATES + MORE_TEMPLATES


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z as a-z."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD),
                    lambda w: w != "")


def _runs(words: Column) -> Column:
    """Hashes of all runs of RUN_WORDS words; too short a text has none."""
    def hashed(all_words: Column) -> Column:
        n = F.greatest(F.size(all_words) - RUN_WORDS + 1, F.lit(0))
        return F.transform(F.slice(all_words, 1, n), lambda w, i: F.xxhash64(
            w, *[F.get(all_words, i + j) for j in range(1, RUN_WORDS)]))

    # As an array's only element the words are computed once, not once for each run.
    return F.transform(F.array(words), hashed)[0]


def _template_runs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    rows = [(i, t.label, t.whole, t.phrase,
             [at for at, word in enumerate(t.phrase.split()) if word in t.names.split()])
            for i, t in enumerate(templates)]
    table = spark.createDataFrame(
        rows, "template int, label string, whole boolean, phrase string, named array<int>")
    words = F.split("phrase", " ")
    return table.select("template", "label", "whole", "named", F.size(words).alias("length"),
                        F.posexplode(_runs(words)).alias("place", "run"))


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """(id, text_hash, label, template, first_word, end_word, score) for each copy of a
    template. text_hash tells apart rows that share an id but not a text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    runs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                       F.posexplode(_runs(words_of(text))).alias("at", "run"))
    known = F.broadcast(_template_runs(docs.sparkSession, templates))
    copy = ["id", "text_hash", "template"]
    diagonal = (F.col("at") - F.col("place")).alias("diagonal")
    # Stored, since whole and merged copies both read the votes: texts are split once.
    votes = cut_lineage(runs.join(known, "run")
                        .groupBy(*copy, "label", "whole", "named", "length", diagonal)
                        .agg(F.collect_set("place").alias("places")))
    # Whole phrases need every run on one diagonal.
    complete = F.size("places") == F.col("length") - RUN_WORDS + 1
    whole = votes.where(F.col("whole") & complete).select(
        *copy, "label", F.col("diagonal").alias("first_word"),
        (F.col("diagonal") + F.col("length")).alias("end_word"), F.lit(1.0).alias("score"))
    # A new copy starts where the next diagonal with votes is not a neighbour.
    along = Window.partitionBy(*copy).orderBy("diagonal")
    starts = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS,
                        F.lit(True))
    merged = (votes.where(~F.col("whole")).withColumn("starts", starts.cast("int"))
              .withColumn("copy", F.sum("starts").over(along))
              .groupBy(*copy, "label", "named", "length", "copy")
              .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("held"),
                   F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
                   F.max(F.col("diagonal") + F.array_max("places") + RUN_WORDS).alias("end_word"))
              .withColumn("score", F.size("held") / (F.col("length") - RUN_WORDS + 1)))
    # A named word is there if one of the runs that it is part of is.
    has_name = F.forall("named", lambda at: F.exists(
        "held", lambda place: place.between(at - RUN_WORDS + 1, at)))
    near = merged.where((F.col("score") >= VERIFIED) & has_name).select(
        *copy, "label", "first_word", "end_word", "score")
    return whole.unionByName(near).withColumnRenamed("id", id_col)


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of words and license notices. The score is that of the best
    notice, 0 without one."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    base = F.col("template") < len(BASE_TEMPLATES)
    found = (license_spans(docs).withColumn("base", F.when(base, F.col("first_word")))
             .groupBy("doc_id", "text_hash")
             .agg(F.count("base").alias("n_base"), F.min("base").alias("first_word"),
                  F.max("base").alias("last_word"),
                  F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",")
                  .alias("base_labels"),
                  F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
                  F.max("score").alias("score")))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"),
                       F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    joined = rows.join(found, (rows["doc_id"].eqNullSafe(found["doc_id"]))
                       & (rows["text_hash"] == found["text_hash"]), "left")
    return joined.select(
        rows["doc_id"], "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"),
        F.col("first_word").cast("bigint").alias("first_word"),
        F.col("last_word").cast("bigint").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
