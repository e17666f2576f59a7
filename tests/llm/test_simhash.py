"""SimHash near-duplicates against all pairs compared one by one."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from martkit.llm import simhash


def _fingerprint(text: str | None) -> int:
    """The definition, bit by bit."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints: dict[int, int], distance: int = 3) -> dict[int, int]:
    """Smallest reachable id by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def _texts() -> list[tuple]:
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(40):
        base = [rnd.choice(words) for _ in range(rnd.choice([2, 5, 60, 300]))]
        rows.append((3 * i, " ".join(base)))
        edited = list(base)
        edited[rnd.randrange(len(edited))] = "edited"
        rows.append((3 * i + 1, " ".join(edited)))
        rows.append((3 * i + 2, " ".join(base).upper()))
    # Empty, missing, blank and very long texts.
    return rows + [(900, ""), (901, None), (902, " \t\n"), (903, "One"), (904, "a b " * 50_000),
                   (905, "Été à là bas x")]


def test_fingerprints_and_groups_match_brute_force(spark):
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: _fingerprint(t) for i, t in rows}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == _groups(prints)


@pytest.mark.parametrize("distance", [1, 2, 3, 5])
@pytest.mark.parametrize("crowded", [2, 500])
def test_no_link_is_lost(spark, distance, crowded):
    rnd = random.Random(distance)
    prints = set()
    for _ in range(25):
        base = rnd.getrandbits(64)
        prints.add(base)
        for _ in range(8):
            changed = base
            for bit in rnd.sample(range(64), rnd.randint(1, distance + 1)):
                changed ^= 1 << bit
            prints.add(changed)
    prints = sorted(prints)
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i)
                                   for i, p in enumerate(prints)], "fp bigint, node bigint")
    found = {tuple(sorted(r)) for r in
             simhash.linked_fingerprints(table, distance, crowded).collect()}
    assert found == {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                     if (prints[i] ^ prints[j]).bit_count() <= distance}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(1, text, "x"), (2, text, "y"), (3, "something else entirely", "x"),
            (3, "something else entirely", "x"), (None, "no id", "x"), (None, text, "x")]
    # `fp`, `node` and `label` are also names inside the operator.
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fp string").withColumn(
        "node", F.lit(1)).withColumn("label", F.lit(2))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "None", "None"]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0
