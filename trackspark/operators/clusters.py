"""Frequented start areas: k-means over activity start positions.

Positions are mapped to points on the unit sphere, where straight-line distance grows
with ground distance everywhere (no distortion near the poles or across the date line),
and clustered with Spark ML's distributed k-means: each refinement round assigns every
start to its nearest centre and moves the centres to their members' mean, with only the
k centres broadcast.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.functions import ground_distance_m


def _unit_vector(lat: str, lon: str) -> list:
    p, q = F.radians(F.col(lat)), F.radians(F.col(lon))
    return [(F.cos(p) * F.cos(q)).alias("_x"), (F.cos(p) * F.sin(q)).alias("_y"), F.sin(p).alias("_z")]


def assign_start_areas(summary: DataFrame, k: int = 8, max_iter: int = 30, seed: int = 7) -> DataFrame:
    """Each located activity with ``area``, the index of its nearest k-means centre.

    k is lowered to the number of distinct start positions when there are fewer.
    """
    located = summary.where(F.col("lat_start").isNotNull() & F.col("lon_start").isNotNull())
    distinct = located.select("lat_start", "lon_start").distinct().limit(k).count()
    if distinct == 0:
        return located.withColumn("area", F.lit(None).cast("int")).limit(0)
    rows = located.select("*", *_unit_vector("lat_start", "lon_start"))
    vec = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="_features").transform(rows)
    if distinct < 2:
        return vec.withColumn("area", F.lit(0)).drop("_x", "_y", "_z", "_features")
    model = KMeans(k=distinct, maxIter=max_iter, seed=seed, featuresCol="_features", predictionCol="area",
                   initMode="k-means||", tol=1e-9).fit(vec)
    return model.transform(vec).drop("_x", "_y", "_z", "_features")


def start_areas(assigned: DataFrame) -> DataFrame:
    """Per area: centre on the ground, activities, kilometres, and the farthest start from the centre.

    The centre is the members' mean unit vector projected back to latitude and longitude.
    """
    x, y, z = (F.col(c) for c in ("_x", "_y", "_z"))
    rows = assigned.select("*", *_unit_vector("lat_start", "lon_start"))
    centres = rows.groupBy("area").agg(
        F.count(F.lit(1)).alias("activities"),
        F.coalesce(F.sum("total_distance_km"), F.lit(0.0)).alias("total_km"),
        F.avg(x).alias("_cx"), F.avg(y).alias("_cy"), F.avg(z).alias("_cz"),
    ).select(
        "area", "activities", "total_km",
        F.degrees(F.atan2(F.col("_cz"), F.sqrt(F.col("_cx") ** 2 + F.col("_cy") ** 2))).alias("center_lat"),
        F.degrees(F.atan2(F.col("_cy"), F.col("_cx"))).alias("center_lon"),
    )
    # One row per area (k rows): broadcast to measure each member's distance to its centre.
    spread = assigned.join(F.broadcast(centres.select("area", "center_lat", "center_lon")), "area").groupBy("area").agg(
        (F.max(ground_distance_m(F.col("lat_start"), F.col("lon_start"), F.col("center_lat"), F.col("center_lon"))) / 1000)
        .alias("radius_km"))
    return centres.join(spread, "area").select("area", "center_lat", "center_lon", "activities", "total_km", "radius_km")
