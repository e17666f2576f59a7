"""Jobs over a whole folder with nulls and repeated rows, against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest
import xxhash

from martkit.llm import (exact_dedup, language_id, language_model, licenses, neighbours, quality,
                         secrets, simhash)
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.read.parquet(f"{sf_dir('odd')}/documents.parquet").collect()
    return {r["doc_id"]: r for r in rows}


def _result(spark, job):
    rows = job(spark, sf_dir("odd")).collect()
    return {r["doc_id"]: r for r in rows}


def test_secret_spans(spark, docs):
    rules = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)", 2, 12),
             ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]
    got = _result(spark, secrets.scan_documents)
    assert set(got) == set(docs)
    for i, row in docs.items():
        spans = [(m.start(), place, m.end(), kind) for place, (kind, rule, group, least)
                 in enumerate(rules) for m in re.finditer(rule, row["text"] or "")
                 if len(m[group]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [got[i][f"n_{kind}"] for kind, *_ in rules] == [
            sum(s[3] == kind for s in spans) for kind, *_ in rules]


def test_fingerprints_and_groups(spark, docs):
    prints = {}
    for i, row in docs.items():
        words = WORD.findall(_lower(row["text"]))
        runs = [" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in runs]
        prints[i] = sum(1 << b for b in range(64)
                        if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids = np.array(sorted(prints))
    value = np.array([prints[i] for i in ids], np.uint64)
    linked = np.bitwise_count(value[:, None] ^ value) <= 3
    group = ids.copy()
    while True:
        lower = np.where(linked, group, ids.max()).min(axis=1)
        if (lower == group).all():
            break
        group = lower
    got = _result(spark, simhash.duplicate_groups)
    assert [(got[i]["fingerprint"], got[i]["component_id"]) for i in ids] == [
        (f"{v:016x}", g) for v, g in zip(value.tolist(), group)]


def test_word_probabilities(spark, docs):
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    tokens = {i: [*WORD.findall(_lower(r["text"])), "\n"] for i, r in docs.items()}
    counts = collections.Counter(w for i in docs if not held[i] for w in tokens[i])
    n = sum(counts.values())
    for i, r in _result(spark, language_model.score_documents).items():
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in tokens[i])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[i], len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), n)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0


def test_license_phrases(spark, docs):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    got = _result(spark, licenses.scan_licenses)
    for i, row in docs.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(row["text"]))
        found = [(j, label) for phrase, label in phrases.items() for j in range(len(words))
                 if words[j:j + len(phrase.split())] == phrase.split()]
        starts = [j for j, _ in found]
        assert (got[i]["n_words"], got[i]["n_base"], got[i]["first_word"], got[i]["last_word"],
                got[i]["base_labels"]) == (
            len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_copies_of_texts(spark, docs):
    groups = collections.defaultdict(list)
    for i, row in docs.items():
        text = row["text"] or ""
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), i))
    got = _result(spark, exact_dedup.document_copies)
    for members in groups.values():
        keep = min(members)[1]
        assert all((got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (
            keep, len(members), i == keep) for _, i in members)


def test_nearest_vectors(spark):
    rows = [(r[0], np.array(r[1], float)) for r in spark.read.parquet(
        f"{sf_dir('odd')}/embeddings.parquet").select("vec_id", "embedding").collect()
        if r[1] is not None and None not in r[1]]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
    want = []
    for q, x in rows:
        if q % 100 == 0:
            near = sorted((float(np.sqrt(((v - x) ** 2).sum())), i) for i, v in rows if i != q)
            want += [(q, rank, i) for rank, (_, i) in enumerate(near[:10], 1)]
    got = neighbours.search_embeddings(spark, sf_dir("odd")).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got) == sorted(want)


def test_held_out_accuracy(spark, docs):
    languages = [r for r in _result(spark, language_id.predict_languages).values()
                 if r["held_out"] and docs[r["doc_id"]]["lang"] and r["lang_pred"] != "und"]
    right = [r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in languages]
    assert len(right) > 150 and np.mean(right) > 0.93
    marks = dict(map(tuple, spark.read.parquet(f"{sf_dir('odd')}/labels.parquet").select(
        "doc_id", "quality").where("quality IS NOT NULL").collect()))
    scored = _result(spark, quality.score_quality)
    right = [scored[i]["predicted"] == mark for i, mark in marks.items()
             if i in scored and scored[i]["held_out"]]
    assert len(right) > 50 and np.mean(right) > 0.9
