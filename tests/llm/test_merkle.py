"""The manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from martkit.llm.merkle import check_rows


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(digests):
    """The root and, for each digest, what lies beside its path: (on the left, digest or "")."""
    paths, place = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, i in zip(paths, place):
            path.append((i & 1, digests[i ^ 1] if i ^ 1 < len(digests) else ""))
        place = [i >> 1 for i in place]
        digests = [_hash("".join(digests[i:i + 2])) for i in range(0, len(digests), 2)]
    return digests[0], paths


def _expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r[:3]))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([_leaf(*r[:3]) for r in groups[g]]) for g in names]
    root, upper = _tree([t[0] for t in trees])
    out = []
    for name, (subroot, paths), above in zip(names, trees, upper):
        for row, path in zip(groups[name], paths):
            digest = _leaf(row[0], row[1], row[3])
            for left, other in path + above:
                digest = _hash(other + digest if left else digest + other)
            beside = "".join(other for _, other in path + above)
            out.append((row[0], _leaf(*row[:3]), subroot, root, _hash(beside), digest,
                        digest == root))
    return out


def _key(row):
    return [(v is not None, v) for v in row]


def test_proofs_equal_a_tree_built_by_hand(spark):
    rows = [(i, "en", f"text {i}", f"text {i}" + ("!" if i % 5 == 0 else "")) for i in range(37)]
    rows += [(100, "fr", "seul", "seul"), (101, None, None, None), (102, None, "", None),
             (None, "de", "é\n", "é\n"), (103, "de", "x", "x"), (103, "de", "x", "x"),
             (103, "de", "y", "y")]
    table = spark.createDataFrame(rows, "id bigint, lang string, text string, got string")
    table = table.withColumn("tree", F.lit(1)).withColumn("digest", F.lit("a name used inside"))
    for span in (1, 2, 10):  # trees of many stored heights, and of one
        got = check_rows(table, ["id", "lang", "text"], "lang", "id", {"text": "got"}, span)
        assert sorted(map(tuple, got.collect()), key=_key) == sorted(_expected(rows), key=_key)


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "en", "a")], "id bigint, lang string, text string")
    row, = check_rows(table, ["id", "lang", "text"], "lang", "id").collect()
    assert row["root"] == row["subroot"] == row["leaf"] == _leaf(1, "en", "a")
    assert row["verified"] and row["proof_sha256"] == _hash("")
    assert check_rows(table.limit(0), ["id", "lang", "text"], "lang", "id").count() == 0
