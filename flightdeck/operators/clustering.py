"""Weighted k-means over destination points.

Points are first reduced to distinct coordinates with a weight (their flight
count), so the iterations touch one row per place, not one per flight.
Spark ML's k-means (k-means|| start, weighted Lloyd iterations) finds the
centres; a few exact Lloyd steps written as DataFrame aggregates then make
the result self-consistent: every point sits in a cluster with a nearest
centre, and every centre is the weighted mean of its points.

Only the ``k`` centres (a fixed, small parameter) ever reach the driver, and
they go back to the tasks as literals of the assignment expression.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _assign(points: DataFrame, centres: list[tuple[int, float, float]]) -> DataFrame:
    """Nearest centre of each point by squared degree distance; ties to the lower cluster id.

    The ``k`` centres are literals in the expression, so assignment is a plain
    projection of each point: no join and no shuffle.
    """
    dists = F.array(
        *[(F.col("lat") - F.lit(c_lat)) ** 2 + (F.col("lon") - F.lit(c_lon)) ** 2 for _, c_lat, c_lon in centres]
    )
    ids = F.array(*[F.lit(cid) for cid, _, _ in centres])
    nearest = F.array_position(dists, F.array_min(dists)).cast("int")
    return points.select("lat", "lon", "w", F.element_at(ids, nearest).alias("cluster"))


def _centres(assigned: DataFrame) -> list[tuple[int, float, float]]:
    rows = (
        assigned.groupBy("cluster")
        .agg(
            (F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("c_lat"),
            (F.sum(F.col("lon") * F.col("w")) / F.sum("w")).alias("c_lon"),
        )
        .orderBy("cluster")
        .collect()
    )
    return [(int(r["cluster"]), float(r["c_lat"]), float(r["c_lon"])) for r in rows]


def weighted_kmeans(
    points: DataFrame, k: int = 8, seed: int = 7
) -> DataFrame:
    """Cluster weighted points ``(lat, lon, w)``; returns them with ``cluster``, ``center_lat``, ``center_lon``."""
    pts = points.select("lat", "lon", F.col("w").cast("double").alias("w")).cache()
    try:
        if pts.isEmpty():
            return pts.select(
                "lat",
                "lon",
                "w",
                F.lit(None).cast("int").alias("cluster"),
                F.lit(None).cast("double").alias("center_lat"),
                F.lit(None).cast("double").alias("center_lon"),
            )
        features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pts)
        model = KMeans(k=k, seed=seed, weightCol="w", maxIter=30, tol=1e-6).fit(features)
        centres = [(i, float(v[0]), float(v[1])) for i, v in enumerate(model.clusterCenters())]
        assigned = _assign(pts, centres)
        stable, seen = False, set()
        # Each change lowers the total distance, so the refinement ends; centres that return differ by rounding only.
        while not stable and tuple(centres) not in seen:
            seen.add(tuple(centres))
            new_centres = _centres(assigned)
            reassigned = _assign(pts, new_centres).cache()
            stable = (
                reassigned.alias("n")
                .join(assigned.alias("o"), ["lat", "lon", "w"])
                .where(F.col("n.cluster") != F.col("o.cluster"))
                .isEmpty()
            )
            assigned.unpersist()
            assigned, centres = reassigned, new_centres
        final = _centres(assigned)
        lat_of = F.create_map(*[x for cid, c_lat, _ in final for x in (F.lit(cid), F.lit(c_lat))])
        lon_of = F.create_map(*[x for cid, _, c_lon in final for x in (F.lit(cid), F.lit(c_lon))])
        return assigned.select(
            "lat",
            "lon",
            "w",
            "cluster",
            F.element_at(lat_of, F.col("cluster")).alias("center_lat"),
            F.element_at(lon_of, F.col("cluster")).alias("center_lon"),
        )
    finally:
        pts.unpersist()
