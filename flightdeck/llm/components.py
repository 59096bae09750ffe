"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.stored import stored


def _to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them; ``upward`` takes larger neighbours, else smaller ones."""
    if upward:
        edges = edges.unionByName(edges.select(F.col("node").alias("root"), F.col("root").alias("node")))
    smallest = edges.groupBy("node").agg(F.min("root").alias("smallest")).withColumn("smallest", F.least("node", "smallest"))
    near = edges.join(smallest, "node")
    moved = near.where(F.col("root") > F.col("node") if upward else F.col("root") > F.col("smallest"))
    linked = moved.select(F.col("root").alias("node"), F.col("smallest").alias("root"))
    return (linked if upward else linked.unionByName(smallest.withColumnRenamed("smallest", "root"))).where("node > root").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``edges`` has two columns of integers, ``node`` and ``root``, in any
    order.  Alternately linking larger and smaller neighbours to the smallest
    one shrinks every component to a star in a logarithmic number of rounds;
    each round is written out, and only its row count and hash come to the
    driver.
    """
    ordered = edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).where("node > root").distinct()
    seen = None
    while True:
        ordered = stored(ordered, "component-edges")
        now = ordered.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == seen:
            return ordered
        seen = now
        ordered = _to_smallest(_to_smallest(ordered, upward=True), upward=False)
