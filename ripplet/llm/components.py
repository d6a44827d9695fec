"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns ``a`` and ``b``, two longs): the root is
    one of the nodes in its component, the same for all of them.

    Each round hooks every node to its smallest neighbour, follows that hook once, and replaces the
    edges by those between the hooks, so the graph shrinks until no edge is left. Rounds are written
    under ``folder``, which executors share; a lost executor costs no more than a round.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges, hooks = stored(edges.where("a <> b").distinct(), "edges_0"), []
    while not edges.isEmpty():
        turn = len(hooks)
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = ends.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("root"))
        smallest = stored(smallest, f"smallest_{turn}")
        beyond = smallest.select(F.col("node").alias("root"), F.col("root").alias("next"))
        hook = stored(smallest.join(beyond, "root").select("node", F.col("next").alias("root")),
                      f"hooks_{turn}")
        left = hook.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = hook.select(F.col("node").alias("b"), F.col("root").alias("y"))
        edges = stored(edges.join(left, "a").join(right, "b").where("x <> y")
                       .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), f"edges_{turn + 1}")
        hooks.append(hook)
    if not hooks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    result = hooks[0]
    for hook in hooks[1:]:  # where a root was itself hooked later, go on from there
        result = result.join(hook.select(F.col("node").alias("root"), F.col("root").alias("next")),
                             "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return stored(result, "roots")
