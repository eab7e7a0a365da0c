"""Connected components of a graph held in a table of links."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, functions as F

from tidebook.session import materialize

# Random bit patterns; each round orders the vertices by id XOR one of them.
_ORDERS = [random.Random(seed).getrandbits(63) for seed in range(64)]


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges(a long, b long)``: one row (id, root) per vertex.

    Each round hooks every vertex to its first neighbour in a random order
    and contracts the graph, which at least halves long chains and collapses
    stars, so the number of rounds grows with the logarithm of the longest
    chain.  Contracted edges are written to the shared folder between
    rounds.  ``root`` is one vertex of the component, not its smallest.

    All joins are merge joins: a broadcast in every round would add up in the
    driver's memory and traffic.
    """
    edges = materialize(edges.where("a <> b").distinct())
    hooks = []
    while not edges.isEmpty():
        order = F.lit(_ORDERS[len(hooks) % len(_ORDERS)])
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        first = F.min(F.col("b").bitwiseXOR(order))
        hook = materialize(ends.groupBy("a").agg(first.alias("first")).select(
            F.col("a").alias("id"),
            F.least(F.col("first"), F.col("a").bitwiseXOR(order)).bitwiseXOR(order).alias("root")))
        hooks.append(hook)
        edges = materialize(
            edges.join(hook.select(F.col("id").alias("a"), F.col("root").alias("ra")).hint("merge"), "a")
            .join(hook.select(F.col("id").alias("b"), F.col("root").alias("rb")).hint("merge"), "b")
            .where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct())
    if not hooks:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    found = hooks[0]
    for hook in hooks[1:]:
        up = hook.select(F.col("id").alias("root"), F.col("root").alias("up")).hint("merge")
        found = (found.join(up, "root", "left")
                 .select("id", F.coalesce("up", "root").alias("root")))
    return found
