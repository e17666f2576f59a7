"""Connected components of a graph whose links are rows of a table.

The links are rewritten until every component is a star around its smallest node. Two
steps alternate: each node's larger neighbours move to its smallest neighbour, then its
smaller neighbours do. A chain of n links needs a number of rounds that grows with log n,
and a round is two grouped minimums (partial aggregation first) and two joins, which
adaptive execution splits where a node has very many links. Each round is written to the
checkpoint folder, so lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("big", "small"))).first()
    return tuple(row)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, label) for every node that has a link to another; label is the smallest
    node of the component. Links may repeat or appear in both directions; a link with a
    NULL end or from a node to itself is ignored. Nodes without links are not returned.
    """
    current = cut_lineage(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("big"), F.least(left, right).alias("small"))
        .distinct())
    state = _state(current)
    while state[0]:
        both = current.select(F.explode(F.array(
            F.struct(F.col("big").alias("node"), F.col("small").alias("other")),
            F.struct(F.col("small").alias("node"), F.col("big").alias("other"))))
            .alias("e")).select("e.*")
        lowest = (both.groupBy("node").agg(F.min("other").alias("low"))
                  .select("node", F.least("node", "low").alias("low")))
        raised = (both.join(lowest, "node").where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("big"), F.col("low").alias("small")).distinct())
        lowest = raised.groupBy("big").agg(F.min("small").alias("low"))
        current = cut_lineage(
            raised.join(lowest, "big")
            .select(F.when(F.col("small") == F.col("low"), F.col("big"))
                    .otherwise(F.col("small")).alias("big"), F.col("low").alias("small"))
            .distinct())
        before, state = state, _state(current)
        if state == before:
            break
    return (current.select(F.col("big").alias("node"), F.col("small").alias("label"))
            .unionByName(current.select(F.col("small").alias("node"),
                                        F.col("small").alias("label")).distinct()))


def shared_key_components(pairs: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, label, size) for (node, key) rows: nodes that share a key are connected.

    Every node of ``pairs`` is returned, also one without a key or with keys of its own;
    label is the smallest node of its component. Each key links its nodes to its smallest
    node only, so a key held by very many nodes yields one link for each.
    """
    held = pairs.where(F.col(key).isNotNull())
    first = held.groupBy(key).agg(F.min(node).alias("_first"), F.max(node).alias("_last"))
    first = first.where(F.col("_first") != F.col("_last"))
    links = held.join(first, key).select(F.col(node).alias("a"), F.col("_first").alias("b"))
    found = connected_components(links, "a", "b")
    nodes = pairs.select(node).distinct()
    labels = cut_lineage(nodes.join(found, nodes[node] == found["node"], "left")
                         .select(nodes[node].alias(node),
                                 F.coalesce("label", nodes[node]).alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(node, "label", "size")
