"""The corpus pipeline: from raw documents to a clean training mix.

Each stage is a function of (spark, documents, source folder) that returns the documents it
keeps. Its result is stored as Parquet, and the next stage reads it from there, so a stage
that fails can start again from what the one before it left.

    run(spark, "/data/corpus").write.parquet("/data/training")

Odd input: a NULL or empty text has no language, so it goes in the first stage. Rows without an id
are no copies of others, and rows that repeat an id count as copies of one document. A NULL
language or source is a value of its own in the mix. Further columns stay as they are, whatever
their names. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import decontaminate, language_id, mixing, secrets, simhash
from martkit.session import checkpoint_dir, read_table


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled documents have."""
    return language_id.keep_known_languages(docs, language_id.fit_language_model(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; the documents stay."""
    hidden = secrets.redact_secrets(docs, secrets.new_ledger_dir(spark))
    return hidden.withColumn("n_chars", F.length("text").cast("bigint"))


def target_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target weights."""
    return mixing.mixed_sample(docs)


STAGES = [
    ("language ID", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("source mix", target_mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``, one after the other."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
    return docs
