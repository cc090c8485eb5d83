"""What happened near what, in place and time: aftershocks of earthquakes,
fires around air-quality stations, and reports of the same disaster.

Places meet in cubes of space instead of bins of degrees.  A straight line is
never longer than the great circle, so places within a cube's side of each
other lie in the same cube or in neighbours, at the poles and the antimeridian
as anywhere else."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import stored
from .components import components
from .conform import conform_usgs, firms_event_time
from .exposure import EARTH_RADIUS_KM, haversine_km

# Sides of the cubes in which quakes of different reach look for aftershocks;
# the last one is wider than the Earth.
REACH_KM = (16, 64, 256, 16384)
# Quakes among which parents are looked for first.
STRONGEST = 10000


def _axes(lat: Column, lng: Column) -> dict[str, Column]:
    """A position in degrees as kilometres from the Earth's centre."""
    a, b = F.radians(lat), F.radians(lng)
    axes = {"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)}
    return {k: v * EARTH_RADIUS_KM for k, v in axes.items()}


def cube_of(lat: Column, lng: Column, side_km: float | Column) -> Column:
    """The cube of space that holds a position in degrees."""
    return F.struct(*[F.floor(v / side_km).alias(k) for k, v in _axes(lat, lng).items()])


def cubes_within(lat: Column, lng: Column, side_km: float | Column, reach_km: Column) -> Column:
    """The cubes that hold all places within ``reach_km`` of a position."""
    # no straight line through the Earth is longer than its diameter
    reach = F.least(reach_km, F.lit(2 * EARTH_RADIUS_KM)) + 0.001
    x, y, z = [F.sequence(F.floor((v - reach) / side_km), F.floor((v + reach) / side_km)) for v in _axes(lat, lng).values()]
    return F.flatten(F.transform(x, lambda i: F.flatten(F.transform(y, lambda j: F.transform(
        z, lambda k: F.struct(i.alias("x"), j.alias("y"), k.alias("z")))))))


def _period(time: Column, hours: float) -> Column:
    """Number of the period of that many hours in which a time lies."""
    return F.floor(F.unix_micros(time.cast("timestamp")) / (hours * 3.6e9))


def _strength_bounds(quakes: DataFrame) -> list[float]:
    """Magnitudes, falling, that part quakes into groups: a first one of about
    STRONGEST, then each about eight times as many as those before it."""
    share, shares = STRONGEST / max(quakes.count(), 1), []
    while share < 1:
        shares.append(1 - share)
        share *= 8
    if not shares:
        return []
    at = quakes.agg(F.percentile_approx("magnitude", F.array(*map(F.lit, shares)), 100000)).first()[0]
    return sorted(set(at), reverse=True)


def _strongest_before(after: DataFrame, main: DataFrame, levels: list[int], days: int) -> DataFrame:
    """rank and parent, the least rank among the quakes of ``main`` that can be
    its parent, for those of ``after`` that have one.

    The least of plain numbers is kept while pairs are joined, so pairs are
    neither sorted nor shuffled."""
    period = _period(F.col("event_time"), 24 * days)
    side = F.element_at(F.array(*map(F.lit, REACH_KM)), F.col("level") + 1)
    main = (main.select("level", F.explode(cubes_within(F.col("latitude"), F.col("longitude"), side, F.col("affected_radius_km"))).alias("cube"),
                        F.array(period, period + 1).alias("periods"), F.col("rank").alias("parent"), F.col("magnitude").alias("strength"),
                        F.col("event_time").alias("time"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng"), "affected_radius_km")
            .withColumn("period", F.explode("periods")).drop("periods"))
    places = F.array(*[F.struct(F.lit(i).alias("level"), cube_of(F.col("latitude"), F.col("longitude"), REACH_KM[i]).alias("cube")) for i in levels])
    after = (after.select("rank", "magnitude", "event_time", "latitude", "longitude", period.alias("period"), F.explode(places).alias("at"))
             .select("*", "at.level", "at.cube").drop("at"))
    gap = F.col("event_time") - F.col("time")
    return (after.join(main.hint("merge"), ["level", "cube", "period"])
            .where((F.col("strength") > F.col("magnitude")) & (gap > F.expr("INTERVAL 0 DAYS")) & (gap <= F.expr(f"INTERVAL {int(days)} DAYS"))
                   & (haversine_km(F.col("lat"), F.col("lng"), F.col("latitude"), F.col("longitude")) <= F.col("affected_radius_km")))
            .groupBy("rank").agg(F.min("parent").alias("parent")))


def quake_sequences(quakes: DataFrame, days: int = 30) -> DataFrame:
    """Main earthquakes and their aftershocks: event_id, parent_id and
    sequence_id for each row of the earthquake bronze table.

    A quake's parent is the strongest of the stronger quakes that came at most
    ``days`` before and within whose affected radius it lies; of equal ones the
    earliest, then the least event_id.  The sequence is named by the quake at
    which the way from parent to parent ends.  A quake without a magnitude or
    time stands alone.

    Quakes are ranked in that order first.  Parents are looked for among the
    few strongest quakes, then among more and more weaker ones, each time only
    for quakes that have none yet: a dense swarm finds most of its parents
    early, and its many weak quakes are hardly compared with each other."""
    radius = conform_usgs(quakes).select(F.expr("substring(hazard_id, 6)").alias("event_id"), "affected_radius_km")
    level = F.lit(len(REACH_KM) - 1)
    for i in range(len(REACH_KM) - 2, -1, -1):
        level = F.when(F.col("affected_radius_km") <= REACH_KM[i], i).otherwise(level)
    known = stored(quakes.where("magnitude is not null and event_time is not null and event_id is not null")
                   .select("event_id", "magnitude", "event_time", "latitude", "longitude")
                   .join(radius.hint("merge"), "event_id").withColumn("level", level)
                   .orderBy(-F.col("magnitude"), "event_time", "event_id").withColumn("rank", F.monotonically_increasing_id()), "quakes")
    main = known.where("affected_radius_km >= 0")
    levels = sorted(r.level for r in main.select("level").distinct().collect()) or [0]
    parents, waiting, above = None, known, None
    for bound in [*_strength_bounds(main), None]:
        strong = main
        if above is not None:
            strong, waiting = strong.where(F.col("magnitude") <= above), waiting.where(F.col("magnitude") < above)
        if bound is not None:
            strong = strong.where(F.col("magnitude") > bound)
        found = stored(_strongest_before(waiting, strong, levels, days), "parents")
        waiting = waiting.join(found.hint("merge"), "rank", "left_anti")
        parents, above = found if parents is None else parents.union(found), bound
    # the strongest quake of a sequence has the least rank of its component
    roots = components(parents.select(F.col("rank").alias("a"), F.col("parent").alias("b")))
    named = lambda rank, name: known.select(F.col("rank").alias(rank), F.col("event_id").alias(name)).hint("merge")
    members = (parents.join(roots.select(F.col("node").alias("rank"), "root").hint("merge"), "rank")
               .join(named("rank", "event_id"), "rank").join(named("parent", "parent_id"), "parent").join(named("root", "sequence_id"), "root"))
    return (quakes.select("event_id").join(members.select("event_id", "parent_id", "sequence_id").hint("merge"), "event_id", "left")
            .select("event_id", "parent_id", F.coalesce("sequence_id", "event_id").alias("sequence_id")))


def smoke_readings(readings: DataFrame, fires: DataFrame, reach_km: float = 100.0, hours: int = 24) -> DataFrame:
    """Fine-particle readings with the fires that burned within ``reach_km``
    during the ``hours`` before: their number, total radiative power and the
    distance of the nearest.  Readings of 0 and below stand for missing
    measurements and are left out.  Latitude and longitude 0 stand for an
    unknown position: such fires don't count, and such readings get nulls.

    Readings are copied only to the cubes around them that hold fires.  What a
    reading has near it is added up while pairs are joined, so pairs are never
    shuffled, however many fires burn around many stations."""
    used = stored(readings.where((F.col("parameter") == "pm25") & (F.col("value") > 0) & F.col("reading_time").isNotNull())
                  .select("location_id", "reading_time", "value", "latitude", "longitude"), "readings")
    placed = (F.col("latitude") != 0) | (F.col("longitude") != 0)
    fire_time = firms_event_time(F.col("acq_date"), F.col("acq_time"))
    burning = stored(fires.where(placed).select(F.col("latitude").alias("lat"), F.col("longitude").alias("lng"), "frp", fire_time.alias("fire_time"),
                                                cube_of(F.col("latitude"), F.col("longitude"), reach_km).alias("cube"))
                     .where("fire_time is not null"), "fires")
    places = (used.where(placed).select("latitude", "longitude").distinct()
              .withColumn("cube", F.explode(cubes_within(F.col("latitude"), F.col("longitude"), reach_km, F.lit(reach_km))))
              .join(burning.select("cube").distinct().hint("merge"), "cube", "left_semi"))
    times = (used.select("latitude", "longitude", "reading_time").distinct().join(places.hint("merge"), ["latitude", "longitude"])
             .withColumn("period", _period(F.col("reading_time"), hours)))
    period = _period(F.col("fire_time"), hours)
    gap = F.col("reading_time") - F.col("fire_time")
    smoke = (times.join(burning.withColumn("period", F.explode(F.array(period, period + 1))).hint("merge"), ["cube", "period"])
             .where((gap >= F.expr("INTERVAL 0 DAYS")) & (gap < F.expr(f"INTERVAL {int(hours)} HOURS")))
             .withColumn("km", haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lng"))).where(F.col("km") <= reach_km)
             .groupBy("latitude", "longitude", "reading_time")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("frp").alias("frp"), F.min("km").alias("nearest_km")))
    return used.join(smoke.hint("merge"), ["latitude", "longitude", "reading_time"], "left").select(
        "location_id", "reading_time", "value", F.when(placed, F.coalesce("n", F.lit(0))).alias("fires"),
        F.when(placed, F.coalesce("frp", F.lit(0.0))).alias("total_frp"), "nearest_km")


def disaster_incidents(events: DataFrame, reach_km: float = 100.0, hours: float = 24) -> DataFrame:
    """Hazard events of different sources that report the same disaster, joined
    into incidents.

    Two events match if they come from different sources, have the same type
    and lie at most ``reach_km`` and ``hours`` apart.  An incident is a largest
    set of events that match directly or through others, and is named by its
    least hazard_id.  Events without a time, a type or a position (latitude and
    longitude 0) match nothing.

    All reports in a small cube and one period match those of other sources
    there, so a cube with several sources is one node, however many reports it
    holds.  Other reports are compared with those in neighbouring cubes.  The
    source with the most reports of a type is never copied to neighbours, and
    copies are sorted into place instead of sent to every executor."""
    placed = ((F.col("latitude") != 0) | (F.col("longitude") != 0)) & F.col("event_time").isNotNull() & F.col("hazard_type").isNotNull()
    period = _period(F.col("event_time"), hours)
    small = cube_of(F.col("latitude"), F.col("longitude"), reach_km / math.sqrt(3) * 0.999)
    reports = stored(events.select("hazard_id", "source", "hazard_type", "event_time", "latitude", "longitude", "severity_score",
                                   F.when(placed, F.struct("hazard_type", small.alias("cube"), period.alias("period"))).alias("cell")), "reports")
    shared = (reports.where("cell is not null").groupBy("cell").agg(F.min("hazard_id").alias("node"), F.min("source").alias("one"), F.max("source").alias("other"))
              .where("one != other").select("cell", "node"))
    reports = stored(reports.join(shared.hint("merge"), "cell", "left").withColumn("node", F.coalesce("node", "hazard_id")), "reports")

    # of two sources, the one with fewer reports of a type is copied; types and sources are few
    counts = reports.where("cell is not null").groupBy("hazard_type", "source").agg(F.count(F.lit(1)).alias("n"))
    rank = F.struct("n", "source")
    ranks = counts.select("hazard_type", "source", rank.alias("rank"), (rank == F.max(rank).over(Window.partitionBy("hazard_type"))).alias("most"))
    ranked = stored(reports.where("cell is not null").join(F.broadcast(ranks), ["hazard_type", "source"])
                    .select("hazard_type", "rank", "most", "node", "event_time", "latitude", "longitude"), "ranked")

    def side(suffix, reports, cubes, periods):
        columns = {"rank": F.col("rank"), "node": F.col("node"), "lat": F.col("latitude"), "lng": F.col("longitude"),
                   "micros": F.unix_micros(F.col("event_time").cast("timestamp"))}
        return (reports.select("hazard_type", cubes.alias("cube"), periods.alias("periods"), *[c.alias(n + suffix) for n, c in columns.items()])
                .withColumn("period", F.explode("periods")).drop("periods"))

    cube = cube_of(F.col("latitude"), F.col("longitude"), reach_km)
    here = side("_a", ranked.where("not most"), F.explode(cubes_within(F.col("latitude"), F.col("longitude"), reach_km, F.lit(reach_km))), F.array(period - 1, period, period + 1))
    links = (here.hint("merge").join(side("_b", ranked, cube, F.array(period)), ["hazard_type", "cube", "period"])
             .where((F.col("rank_a") < F.col("rank_b")) & (F.col("node_a") != F.col("node_b"))
                    & (F.abs(F.col("micros_a") - F.col("micros_b")) <= hours * 3.6e9)
                    & (haversine_km(F.col("lat_a"), F.col("lng_a"), F.col("lat_b"), F.col("lng_b")) <= reach_km))
             .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
    return (reports.join(components(links).hint("merge"), "node", "left").groupBy(F.coalesce("root", "node").alias("incident_id"))
            .agg(F.min("hazard_type").alias("hazard_type"), F.sort_array(F.collect_set("source")).alias("sources"), F.count(F.lit(1)).alias("events"),
                 F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"), F.max("severity_score").alias("max_score")))
