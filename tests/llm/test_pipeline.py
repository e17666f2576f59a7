"""The whole pipeline over a few documents with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = ("doc_id bigint, text string, lang string, source string, n_chars bigint, mix int, "
           "spans string, fp string, label int")
WORDS = {"en": "the of and to in is that for it was on are with they this have from".split(),
         "de": "der die und das ist nicht ein von mit sich auf auch als werden aus".split()}


def _row(i, text, lang, source="a"):
    return (i, text, lang, source, len(text or ""), i and i + 1, "kept", "x", None)


def test_odd_rows_go_through_all_stages(spark, tmp_path):
    pick = random.Random(1)
    prose = lambda lang: " ".join(pick.choice(WORDS[lang]) + str(pick.randint(0, 99))
                                  for _ in range(60))
    item = " ".join(f"question{i}" for i in range(20))
    secret = "token = abcdefghijklmnop1234"  # made up
    rows = [_row(i, prose("de" if i % 3 else "en"), "de" if i % 3 else "en", f"s{i % 4}")
            for i in range(200)]
    rows += [rows[5], _row(300, None, "en"), _row(301, "", None), _row(302, rows[7][1], "de"),
             _row(303, f"{prose('en')} {item} {prose('en')}", "en"),
             _row(None, prose("en"), None, None)]
    rows += [_row(400 + i, f"{prose('en')} {secret}", "en") for i in range(20)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
    got = out.collect()
    ids = [r["doc_id"] for r in got]
    assert 60 < len(got) < 222 and len(set(ids)) == len(ids)
    assert not {300, 301, 302, 303} & set(ids)
    assert not any("abcdefghijklmnop" in r["text"] for r in got)
    assert all((r["spans"], r["mix"]) == ("kept", r["doc_id"] and r["doc_id"] + 1) for r in got)


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
