"""Groups of equal texts against grouping in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from martkit.llm.exact_dedup import ContentTable, copy_groups


def _expected(rows):
    groups = {}
    for row_id, text in rows:
        bare = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        groups.setdefault(bare, []).append((row_id, text or ""))
    for bare, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0]))[0]
        for row_id, _ in members:
            yield (row_id, keep, len(members), row_id == keep,
                   hashlib.sha256(bare.encode()).hexdigest())


def test_groups_equal_plain_grouping(spark):
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choice("abcdé") for _ in range(pick.randint(1, 4))))
            for i in range(300)]
    rows += [(i, "one text in a third of all rows" + " " * (i % 3)) for i in range(300, 450)]
    rows += [(500, None), (501, ""), (502, " \t\r\n"), (503, " "), (504, "a\u0000b"),
             (505, "long " * 50_000), (506, "long" * 50_000), (None, "no id"), (None, "noid")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    table = table.selectExpr("*", "'x' AS digest", "1 AS copies")
    want = sorted(_expected(rows), key=str)
    assert sorted(map(tuple, copy_groups(table).collect()), key=str) == want
    # Tables with hardly any room: most contents are dealt again, several times.
    small = copy_groups(table, table_bytes=20, bucket_bytes=200)
    assert sorted(map(tuple, small.collect()), key=str) == want
    assert copy_groups(table.limit(0)).count() == 0


def test_table_refuses_new_contents_when_full_but_counts_copies():
    table = ContentTable(room=5)
    assert table.add("d1", b"first", 1, 5, 9)
    assert not table.add("d2", b"second", 1, 6, 1)
    assert table.add("d1", b"first", 2, 7, 4)
    assert table.drain(3, False) == [(3, "d1", None, 3, 7, 4, True)]
    assert table.add("d2", b"larger than the room", 1, 6, 1)
    with pytest.raises(ValueError, match="two different texts"):
        table.add("d2", b"other", 1, 6, 1)
