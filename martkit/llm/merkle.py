"""A manifest that proves which rows a dataset holds: a Merkle tree over row digests.

Every row is a leaf, the SHA-256 of its encoded columns. The leaves of a group, such as a
language, are hashed pairwise, level by level, up to one digest for the group; the groups'
digests give one root in the same way. Whoever knows the root can check a single row with a proof:
the digests beside its path to the root.

The tree is stored by content: a record maps a digest to the up to 1,024 digests that lie ten
levels below it. Building it takes one grouping of digests for each ten levels. Proofs are found
from the top: requests go down from the root, choose a child by the digits of the row's rank, keep
the children not chosen, and turn the path around at the leaf. Requests meet the records in groups
of at most 1,024, so no part of the tree is visited by one task for all rows.

Odd input: NULL is encoded unlike any value, so a NULL and an empty text differ. A NULL group comes
first, and so does a NULL id. Rows that repeat an id are ordered by their digest; equal rows have
equal leaves and a proof each. A group of one row has its leaf as digest. An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import join_dimension
from martkit.operators.ordering import dense_ids
from martkit.session import checkpoint_dir, cut_lineage

# Levels that one stored record spans.
SPAN = 10

_RECORDS = "tree string, pos bigint, size bigint, digest string, levels int, children array<string>"


def encoded(column: str, source: str | None = None) -> Column:
    """`-` for NULL, else the value's length in bytes, a colon and the value as text.

    ``source`` may name another column that holds the value.
    """
    value = F.col(f"`{source or column}`").cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def row_digest(columns: list[str], sources: dict[str, str] | None = None) -> Column:
    """The leaf of a row: lower-case hexadecimal SHA-256 of its encoded columns."""
    sources = sources or {}
    return F.sha2(F.concat(*[encoded(c, sources.get(c)) for c in columns]), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels_up(digests: list[str], n: int | None = None) -> list[list[str]]:
    """The digests and the ``n`` levels above them; without ``n``, up to a single digest."""
    levels = [digests]
    while len(levels) <= n if n is not None else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def _make_record(span: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """One record from the digests below it."""
    def make(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        first = rows.iloc[0]
        whole_tree = first["size"] <= 1 << span
        levels = _levels_up(list(rows["digest"]), None if whole_tree else span)
        return pd.DataFrame([{
            "tree": first["tree"], "pos": first["pos"] >> span,
            "size": ((first["size"] - 1) >> span) + 1, "digest": levels[-1][0],
            "levels": len(levels) - 1, "children": levels[0]}])
    return make


def grow_trees(nodes: DataFrame, folder: str, span: int = SPAN
               ) -> tuple[DataFrame, list[DataFrame]]:
    """Build a tree over the digests of each ``tree`` and store its records in ``folder``.

    ``nodes`` has the columns tree, pos (0, 1, ...), size (the tree's number of nodes) and digest.
    Returns (tree, digest, height) of each tree's top, height being the records from top to leaf,
    and the records (digest, levels, children) of each such height, lowest first.
    """
    spark = nodes.sparkSession
    largest = nodes.agg(F.max("size")).first()[0] or 0
    tops = nodes.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))
    stored: list[DataFrame] = []
    while largest > 1:
        path = f"{folder}/height-{len(stored) + 1}"
        (nodes.where("size > 1").groupBy("tree", F.shiftright("pos", span).alias("part"))
         .applyInPandas(_make_record(span), _RECORDS).write.parquet(path))
        nodes = spark.read.parquet(path)
        stored.append(nodes.select("digest", "levels", "children").dropDuplicates(["digest"]))
        tops = tops.unionByName(nodes.where("size = 1").select(
            "tree", "digest", F.lit(len(stored)).alias("height")))
        largest = ((largest - 1) >> span) + 1
    return tops, stored


def _go_down(span: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Follow all requests within one record: their digests at its foot, and the paths there."""
    def go(asked: pd.DataFrame, opened: pd.DataFrame) -> pd.DataFrame:
        if not len(asked):
            return asked.assign(digest=None, path=None)
        record = opened.iloc[0]
        levels = _levels_up(list(record["children"]), int(record["levels"]))
        if levels[-1] != [record["digest"]]:
            raise ValueError(f"the record of {record['digest']} does not hold its content")
        levels.pop()
        # What a path keeps at each node: the child not chosen, and the side it is on.
        kept = [[("L" if i & 1 else "R") + level[i ^ 1] if i ^ 1 < len(level) else ""
                 for i in range(len(level))] for level in levels]
        above, down = list(record["path"]), range(len(levels) - 1, -1, -1)
        ranks = [int(p) & ((1 << span) - 1) for p in asked["pos"]]
        return asked.assign(digest=[levels[0][r] for r in ranks],
                            path=[above + [kept[d][r >> d] for d in down] for r in ranks])
    return go


def find_proofs(tops: DataFrame, stored: list[DataFrame], requests: DataFrame,
                span: int = SPAN) -> DataFrame:
    """``requests`` (tree, pos and any other columns) with the ``digest`` found there and its
    ``path``: the digests beside it from the leaf up, each after an L or R for its side, or an
    empty text where there is none."""
    def at(height: int) -> DataFrame:
        return (tops.where(F.col("height") == height)
                .select("tree", F.lit(0).cast("bigint").alias("pos"), "digest",
                        F.expr("cast(array() as array<string>)").alias("path")))

    current = at(len(stored))
    for height in range(len(stored), 0, -1):
        asked = requests
        if height > 1:
            rank = F.shiftright("pos", span * (height - 1))
            asked = requests.select("tree", rank.alias("pos")).distinct()
        opened = current.join(stored[height - 1], "digest").select(
            F.col("tree").alias("of"), F.col("pos").alias("part"), "digest", "path", "levels",
            "children")
        # Trees that are less high have no record here; they join further down.
        asked = join_dimension(asked, tops, [("tree", "tree")], {"_height": "height"}, "inner")
        asked = asked.where(F.col("_height") >= height).drop("_height")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in asked.schema)
        found = (asked.groupBy("tree", F.shiftright("pos", span).alias("part"))
                 .cogroup(opened.groupBy("of", "part"))
                 .applyInPandas(_go_down(span), f"{schema}, digest string, path array<string>"))
        if height > 1:
            current = cut_lineage(found.select("tree", "pos", "digest", "path")
                                  .unionByName(at(height - 1)))
    single = join_dimension(requests, tops.where("height = 0"), [("tree", "tree")],
                            {"digest": "digest"}, "inner").withColumn(
        "path", F.expr("cast(array() as array<string>)"))
    if not stored:
        return single
    return found.withColumn("path", F.reverse("path")).unionByName(single)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    def up(digest: Column, beside: Column) -> Column:
        other = F.substring(beside, 2, 64)
        return F.sha2(F.when(beside.startswith("L"), F.concat(other, digest))
                      .otherwise(F.concat(digest, other)), 256)
    return F.aggregate(path, leaf, up)


def check_rows(rows: DataFrame, columns: list[str], group_col: str, id_col: str,
               received: dict[str, str] | None = None, span: int = SPAN) -> DataFrame:
    """Build the manifest of ``rows`` and check received copies of them against its root.

    Leaves hash ``columns`` in this order. ``received`` maps a column to the one that holds its
    value as it was received; all others were received as they are. Returns one row per row: its
    id, leaf, subroot (its group's digest), root, proof_sha256 (of the digests beside its path, in
    one text), folded_root (from the received copy and the proof) and verified (it is the root).
    """
    folder = f"{checkpoint_dir(rows.sparkSession).rstrip('/')}/merkle-{uuid.uuid4().hex}"
    # A NULL group sorts before all others, which get a common first character.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit(""))
    leaf = row_digest(columns)
    changed = F.lit(False)
    for c, source in (received or {}).items():
        changed = changed | ~F.col(f"`{c}`").eqNullSafe(F.col(f"`{source}`"))
    leaves = cut_lineage(rows.select(
        tree.alias("tree"), F.col(f"`{id_col}`").alias("id"), leaf.alias("leaf"),
        F.when(changed, row_digest(columns, received)).alias("received")))
    placed = dense_ids(leaves, ["tree", "id", "leaf"], id_col="place")
    groups = cut_lineage(placed.groupBy("tree").agg(F.min("place").alias("first"),
                                                    F.count(F.lit(1)).alias("size")))
    placed = join_dimension(placed, groups, [("tree", "tree")], {"first": "first", "size": "size"},
                            "inner").withColumn("pos", F.col("place") - F.col("first"))
    tops, stored = grow_trees(placed.select("tree", "pos", "size", F.col("leaf").alias("digest")),
                              f"{folder}/groups", span)
    tops = cut_lineage(tops)
    n_groups = tops.count()
    forest = dense_ids(tops.select(F.col("tree").alias("group"), F.col("digest").alias("subroot")),
                       ["group"], id_col="pos", start=0)
    forest = forest.select(F.lit("").alias("tree"), "pos", "group", "subroot",
                           F.lit(n_groups).cast("bigint").alias("size"))
    root, above = grow_trees(forest.withColumn("digest", F.col("subroot")), f"{folder}/root", span)
    root = cut_lineage(root)
    upper = join_dimension(find_proofs(root, above, forest.drop("size"), span), root, [("tree", "tree")],
                           {"root": "digest"}, "inner")
    upper = cut_lineage(upper.select("group", "subroot", "root", F.col("path").alias("upper")))
    found = find_proofs(tops, stored, placed.select("tree", "pos", "id", "received"), span)
    found = join_dimension(found, upper, [("tree", "group")],
                           {c: c for c in ("subroot", "root", "upper")}, "inner")
    path = F.concat("path", "upper")
    beside = F.array_join(F.transform(path, lambda d: F.substring(d, 2, 64)), "")
    found = found.select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(beside, 256).alias("proof_sha256"),
        fold(F.coalesce("received", "digest"), path).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
