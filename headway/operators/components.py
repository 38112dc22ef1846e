"""Connected components of a graph of any size, by randomised contraction.

Every round, each node moves to the neighbour (or itself) with the smallest
random rank, and the edges move along. A constant share of the nodes vanishes
each time, whatever the shape of the graph, so the edges are used up after a
number of rounds that grows with the logarithm of the graph. The moves of all
rounds, replayed in order, lead every node to the last node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes with their ``component``, named after its smallest node.

    ``edges`` has the columns ``a`` and ``b`` of any one sortable type, in
    either direction and with repeats or loops. A node of loops alone forms a
    component of its own; null nodes are ignored.
    """
    edges = stored(edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b").distinct(), "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = edges.where("a <> b")
    moves = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda x: F.struct(F.xxhash64(F.lit(len(moves)), F.col(x)).alias("rank"), F.col(x).alias("to"))
        best = both.groupBy("a").agg(F.min(rank("b")).alias("best"))
        move = stored(best.select("a", F.least("best", rank("a"))["to"].alias("to")), "moves")
        moves.append(move)
        edges = stored(edges.join(move, "a").select(F.col("to").alias("a"), "b")
                       .join(move.select(F.col("a").alias("b"), F.col("to").alias("end")), "b")
                       .where("a <> end")
                       .select(F.least("a", "end").alias("a"), F.greatest("a", "end").alias("b")).distinct(), "edges")
    last = nodes.withColumn("last", F.col("node"))
    for move in moves:
        last = (last.join(move.withColumnRenamed("a", "last"), "last", "left")
                .select("node", F.coalesce("to", "last").alias("last")))
    last = stored(last, "components")
    names = last.groupBy("last").agg(F.min("node").alias("component"))
    return last.join(names, "last").select("node", "component")
