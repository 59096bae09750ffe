"""How central each place of a route network is."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Steps planned at once; their result is written out, so that plans stay short and a lost executor costs little.
STEPS_AT_ONCE = 4


def hub_scores(routes: DataFrame, work_dir: str, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """PageRank of a network given as ``(origin, dest, flights)``, one row per route: ``place`` and ``score``.

    A place passes the share ``damping`` of its score on along its routes, by
    their flights.  The rest, and all that places without departures hold, is
    spread evenly.  Scores sum to 1, and each lies within ``tolerance`` (a
    share) of the exact solution.  Interim tables go to new folders under
    ``work_dir``.

    The network is an aggregate, with a row per route however many flights
    there are; only the number of places and the size of the last change reach
    Spark's driver.
    """
    spark = routes.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(work_dir, name))
        return spark.read.parquet(os.path.join(work_dir, name))

    shares = routes.groupBy("origin").agg(F.sum("flights").alias("_departures"))
    passed = routes.join(shares, "origin").select("origin", "dest", (F.col("flights") / F.col("_departures")).alias("share"))
    places = routes.select(F.explode(F.array("origin", "dest")).alias("place")).distinct()
    # An empty link from each place to itself keeps places that nothing flies to.
    links = written(passed.unionByName(places.select(F.col("place").alias("origin"), F.col("place").alias("dest"), F.lit(0.0).alias("share"))), "links")
    count = links.select("dest").distinct().count()
    scores = links.select(F.col("dest").alias("place")).distinct().withColumn("score", F.lit(1.0 / max(count, 1)))

    all_places = Window.partitionBy(F.lit(0))  # one row per place
    # What is left to change is at most damping / (1 - damping) times the last change, and no score is under (1 - damping) / count.
    enough = tolerance * (1 - damping) ** 2 / (damping * max(count, 1))
    rounds, change = 0, 1.0
    while count and change > enough:
        for _ in range(STEPS_AT_ONCE):
            arriving = links.join(scores.select(F.col("place").alias("origin"), "score"), "origin").groupBy(F.col("dest").alias("place"))
            arrived = arriving.agg(F.sum(F.col("share") * F.col("score")).alias("_in"))
            before, scores = scores, arrived.select("place", (damping * (F.col("_in") - F.avg("_in").over(all_places)) + 1.0 / count).alias("score"))
        moved = scores.join(before.withColumnRenamed("score", "_before"), "place")
        moved = written(moved.select("place", "score", F.abs(F.col("score") - F.col("_before")).alias("_change")), f"scores-{rounds}")
        change, rounds = moved.agg(F.sum("_change")).first()[0], rounds + 1
        scores = moved.drop("_change")
    return scores
