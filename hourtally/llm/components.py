"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); the component is one of its nodes.

    Each pass renames every node to the neighbour (or itself) that comes
    first in a random order, then drops edges that have become loops.  A
    constant share of the names goes with each pass, so their number is
    logarithmic; both tables are written to shared storage between passes.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    names = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("name", F.col("node"))
    step = 0
    while not edges.isEmpty():
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The first pass takes the smallest neighbour, which resolves stars around it at once.
        order = lambda c: F.struct((F.xxhash64(c, F.lit(step)) if step else F.col(c)).alias("o"), F.col(c).alias("n"))
        renamed = stored(near.groupBy("a").agg(F.min(order("b")).alias("b"))
                         .select(F.col("a").alias("old"), F.least(order("a"), F.col("b"))["n"].alias("new")), "renamed")
        names = stored(names.join(renamed, names["name"] == renamed["old"], "left")
                       .select("node", F.coalesce("new", "name").alias("name")), "names")
        edges = stored(edges.join(renamed, edges["a"] == renamed["old"]).select(F.col("new").alias("a"), "b")
                       .join(renamed, F.col("b") == renamed["old"]).select("a", F.col("new").alias("b"))
                       .where("a <> b").distinct(), "edges")
        step += 1
    return names.select("node", F.col("name").alias("component"))
