"""Single observations joined into what they observe: spells of polluted air
and areas that burned."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import stored
from .components import components
from .exposure import EARTH_RADIUS_KM, haversine_km

SEVERE_PM25, CRITICAL_PM25 = 150.0, 250.0


def air_episodes(readings: DataFrame) -> DataFrame:
    """Runs of consecutive fine-particle readings above 150 at one station.

    A reading of 150 or less ends a run; a pause without readings does not.
    Values of 0 and below stand for missing measurements and are ignored.

    Runs are numbered by the readings that ended one before.  These are
    counted within each day and then added up over a station's days, so the
    readings of a busy station are never sorted in one task."""
    severe = F.col("value") > SEVERE_PM25
    used = (readings.where((F.col("parameter") == "pm25") & F.col("reading_time").isNotNull() & (F.col("value") > 0))
            .select("location_id", "reading_time", "value", F.to_date("reading_time").alias("day")))
    in_day = Window.partitionBy("location_id", "day").orderBy("reading_time").rowsBetween(Window.unboundedPreceding, 0)
    pieces = (used.withColumn("ended", F.count_if(~severe).over(in_day)).where(severe)
              .groupBy("location_id", "day", "ended")
              .agg(F.min("reading_time").alias("start_time"), F.max("reading_time").alias("end_time"),
                   F.count(F.lit(1)).alias("readings"), F.max("value").alias("max_value")))
    earlier = Window.partitionBy("location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (used.groupBy("location_id", "day").agg(F.count_if(~severe).alias("ends"))
            .select(F.col("location_id").alias("_station"), F.col("day").alias("_day"),
                    F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("before")))
    runs = pieces.join(days, F.col("location_id").eqNullSafe(F.col("_station")) & (F.col("day") == F.col("_day")))
    return (runs.groupBy("location_id", (F.col("before") + F.col("ended")).alias("run"))
            .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                 F.sum("readings").alias("readings"), F.max("max_value").alias("max_value"))
            .withColumn("severity_level", F.when(F.col("max_value") > CRITICAL_PM25, "critical").otherwise("high"))
            .drop("run"))


def _cube(axis: Column, side_km: float) -> Column:
    return F.floor(axis * (EARTH_RADIUS_KM / side_km))


def burn_areas(fires: DataFrame, reach_km: float = 2.0) -> DataFrame:
    """Areas of fire detections that lie within ``reach_km`` of each other,
    directly or through others, whatever their dates.  Detections at latitude
    and longitude 0 have no known position and are left out.

    Space is cut into cubes so small that all detections in one belong
    together.  The areas are the connected components of the cubes, not of the
    detections, so a field that burns every year costs no more links.

    Neighbouring cubes are first compared by one position each, which joins
    nearly all cubes of a dense fire.  All distinct positions are compared only
    between cubes that this leaves apart.  Tables of cubes grow with the fires,
    so none of them is sent through Spark's driver."""
    side = reach_km / math.sqrt(3) * 0.999
    lat, lng = F.radians("latitude"), F.radians("longitude")
    cube = F.struct(_cube(F.cos(lat) * F.cos(lng), side).alias("x"), _cube(F.cos(lat) * F.sin(lng), side).alias("y"),
                    _cube(F.sin(lat), side).alias("z"))
    placed = stored(fires.where((F.col("latitude") != 0) | (F.col("longitude") != 0))
                    .select("event_id", "acq_date", "frp", "latitude", "longitude", cube.alias("cube")), "fires")
    spots = placed.select("cube", "latitude", "longitude").distinct()
    cubes = placed.select("cube").distinct()
    near = [(x, y, z) for x in range(3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    shifted = F.array(*[F.struct((F.col("cube.x") + x).alias("x"), (F.col("cube.y") + y).alias("y"),
                                 (F.col("cube.z") + z).alias("z")) for x, y, z in near])
    pairs = stored(cubes.select(F.col("cube").alias("a"), F.explode(shifted).alias("b"))
                   .join(cubes.select(F.col("cube").alias("b")).hint("merge"), "b", "left_semi"), "pairs")

    def close(pairs, positions):
        here, there = [positions.select(F.col("cube").alias(c), F.struct("latitude", "longitude").alias(f"at_{c}")) for c in "ab"]
        at = [F.col(f"at_{c}.{axis}") for c in "ab" for axis in ("latitude", "longitude")]
        return pairs.join(here.hint("merge"), "a").join(there.hint("merge"), "b").where(haversine_km(*at) <= reach_km).select("a", "b").distinct()

    one_each = spots.groupBy("cube").agg(F.min(F.struct("latitude", "longitude")).alias("at")).select("cube", "at.*")
    joined = components(close(pairs, one_each))
    group_a, group_b = [joined.select(F.col("node").alias(c), F.col("root").alias(f"group_{c}")) for c in "ab"]
    apart = (pairs.join(group_a.hint("merge"), "a", "left").join(group_b.hint("merge"), "b", "left")
             .where(~F.col("group_a").eqNullSafe(F.col("group_b")) | F.col("group_a").isNull()).select("a", "b"))
    links = joined.select(F.col("node").alias("a"), F.col("root").alias("b")).union(close(apart, spots))
    roots = components(links).withColumnRenamed("node", "cube")
    return (placed.groupBy("cube")
            .agg(F.min("event_id").alias("area_id"), F.count(F.lit(1)).alias("detections"),
                 F.min("acq_date").alias("first_date"), F.max("acq_date").alias("last_date"), F.max("frp").alias("max_frp"))
            .join(roots.hint("merge"), "cube", "left").groupBy(F.coalesce("root", "cube").alias("root"))
            .agg(F.min("area_id").alias("area_id"), F.sum("detections").alias("detections"),
                 F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
                 F.max("max_frp").alias("max_frp"))
            .drop("root"))
