"""Best efforts: the least time in which an activity covers a given distance anywhere along its way."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackspark.functions import elapsed_seconds
from trackspark.operators.ordered import positioned
from trackspark.operators.scans import SUM, running

TARGETS_M = (1000, 5000, 10_000)


def best_efforts(enriched: DataFrame, path: str, targets_m: tuple[int, ...] = TARGETS_M, stretch_m: int = 5000,
                 chunk_rows: int = 20_000) -> DataFrame:
    """Per activity and target that it covers: file_name, target_m, seconds and start_time.

    Each point looks for the latest earlier point that lies at least the target behind it. The way is the running sum
    of steps in whole centimetres, and points are grouped by stretches of it, so a long activity is spread over many
    tasks. The point looked for is at most one step from the exact distance; so each stretch also gets the last points
    of the stretch before. Intermediate tables go to ``path``.
    """
    timed = enriched.where("time IS NOT NULL").select("file_name", "point_idx", "time", F.round(F.coalesce("distance_step_m", F.lit(0.0)) * 100).cast("long").alias("step"))
    ordered, _ = positioned(timed, [F.col("file_name"), F.col("point_idx")], f"{path}/ordered")
    # The sum runs on over all activities: only differences within one matter.
    way = running(ordered, {"way": (SUM, F.col("step"))}, chunk_rows)
    # Of points at the same place of the way, the first one ends an effort soonest and the last one starts it latest.
    places = way.groupBy("file_name", "way").agg(F.min("time").alias("arrival"), F.max("time").alias("departure"), F.max("step").alias("step"))
    places.write.mode("overwrite").parquet(f"{path}/places")
    places = enriched.sparkSession.read.parquet(f"{path}/places")
    reach = places.agg(F.max("step")).first()[0] or 0
    stretch = max(stretch_m * 100, reach)

    own = F.floor(F.col("way") / stretch)
    next_too = F.when(F.col("way") % stretch >= stretch - reach, F.array(own, own + 1)).otherwise(F.array(own))
    starts = places.select("file_name", F.explode(next_too).alias("stretch"), F.col("way").alias("at"), F.lit(0).alias("target_m"), "departure", F.lit(None).cast("timestamp").alias("arrival"))
    ends = places.select("file_name", "way", "arrival", F.explode(F.array(*map(F.lit, targets_m))).alias("target_m")).withColumn("at", F.col("way") - F.col("target_m") * 100)
    ends = ends.select("file_name", F.floor(F.col("at") / stretch).alias("stretch"), "at", "target_m", F.lit(None).cast("timestamp").alias("departure"), "arrival")
    order = Window.partitionBy("file_name", "stretch").orderBy("at", "target_m")
    efforts = starts.unionByName(ends).withColumn("start_time", F.last("departure", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    efforts = efforts.where("target_m > 0 AND start_time IS NOT NULL").withColumn("seconds", elapsed_seconds(F.col("start_time"), F.col("arrival")))
    best = efforts.groupBy("file_name", "target_m").agg(F.min(F.struct("seconds", "start_time")).alias("best"))
    return best.select("file_name", "target_m", "best.seconds", "best.start_time")
