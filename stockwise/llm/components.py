"""Connected components of a graph of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for links ``a``, ``b``.

    In each round every node hooks onto its smallest neighbour, if that is
    smaller, and linked pairs become links between the hooks. Nodes that hook
    vanish, so rounds grow with the logarithm of the longest chain. A node with
    very many links is only ever aggregated or joined, never gathered.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().transform(saved)
    roots = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node")).transform(saved)
    while not links.isEmpty():
        hooks = links.groupBy("a").agg(F.min("b").alias("b"))
        # A hook may itself have hooked further down: follow it once.
        further = hooks.select(F.col("a").alias("b"), F.col("b").alias("c"))
        hooks = hooks.join(further, "b", "left").select("a", F.coalesce("c", "b").alias("to")).transform(saved)
        roots = moved(roots, hooks, "root").transform(saved)
        links = moved(moved(links, hooks, "a"), hooks, "b").filter("a <> b")
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().transform(saved)
    return roots


def moved(df: DataFrame, hooks: DataFrame, column: str) -> DataFrame:
    """``df`` with the nodes in ``column`` replaced by what they hooked onto."""
    to = hooks.select(F.col("a").alias(column), F.col("to"))
    return df.join(to, column, "left").withColumn(column, F.coalesce("to", column)).drop("to")
