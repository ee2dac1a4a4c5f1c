"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasfold.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that is not the smallest of its component; root is the smallest.

    Each round ties every node's larger neighbours to its smallest neighbour,
    then its smaller ones, until the edges form stars.  The number of rounds
    grows with the logarithm of the longest path; edges never multiply.
    """
    state = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = None
    while True:
        both = state.union(state.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        larger = both.where("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(lowest, "node").where("root != least").select("root", "least")
        state = saved(smaller.union(lowest).toDF("node", "root").distinct())
        now = state.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long"))).first()
        if now == before:
            return state
        before = now
