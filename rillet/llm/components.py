"""Connected components of links between rows, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import saved


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root``: each linked node and the smallest node it is connected with.

    In every round each node points to its smallest neighbour, or to itself, and takes that
    one's pointer; nodes with one pointer become one node.  The number of links shrinks by a
    factor each round, nothing is gathered on the driver, and each round is written, so it
    survives lost executors.  Links may come in either direction and repeatedly.
    """
    left = saved(links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = saved(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("up")), "parents")
        above = parent.select(F.col("node").alias("up"), F.col("up").alias("top"))
        parent = saved(parent.join(above, "up").select("node", F.col("top").alias("up")), "grandparents")
        rounds.append(parent)
        of_a, of_b = (parent.select(F.col("node").alias(x), F.col("up").alias(f"up_{x}")) for x in "ab")
        left = saved(left.join(of_a, "a").join(of_b, "b").select(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
                     .filter("a != b").distinct(), "links")
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop().withColumnRenamed("up", "root")
    while rounds:
        later = roots.select(F.col("node").alias("up"), F.col("root").alias("later"))
        roots = saved(rounds.pop().join(later, "up", "left").select(
            "node", F.coalesce("later", "up").alias("root")), "roots")
    return roots
