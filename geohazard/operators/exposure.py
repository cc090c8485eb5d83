"""Gold exposure: how many people live near each severe hazard event.

An event's exposure is the population of the resolution-7 cells within
``k = ceil(radius / 5.2)`` grid steps of its own cell.  The ring disk stands
in for a distance join and turns it into an equi-join on cell ids:

    severe events -> distinct (centre, k) -> disk cells -> join population
    per cell -> sum per (centre, k) -> join back to the events

Aftershock sequences and repeated fire detections share centre cells, so the
grid expansion and the join run once per distinct (centre, k), not once per
event.  The population side is aggregated per cell before the join, and also
per coarser cell, so that the inside of a wide disk is joined as few rows.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import as_of_lit, checkpoint_root
from ..storage import stored
from .grid import (KM_PER_RING, cell_hex, expand_disk, expand_disk_cells, hex_cell, merged_disk_cells, population_by_cell,
                   population_by_level, population_cells, ring_count, valid_position)

SEVERE_LEVELS = ("high", "critical")
EARTH_RADIUS_KM = 6371.0088


def severe_events(events: DataFrame, levels=SEVERE_LEVELS) -> DataFrame:
    """Events whose severity level is exactly one of ``levels``."""
    return events.where(F.col("severity_level").isin(*levels))


def disk_population(severe: DataFrame, cells: DataFrame, km_per_ring: float = KM_PER_RING) -> DataFrame:
    """Disk cells of each severe event that have a population row:
    hazard_id, h3_index_res7, population (the cell's total over all years)."""
    disks = expand_disk(severe, km_per_ring).withColumn("cell", hex_cell(F.col("h3_index_res7")))
    pop = population_by_cell(cells)
    return disks.join(pop, "cell", "inner").select("hazard_id", "h3_index_res7", "population")


def exposure_by_event(matched: DataFrame) -> DataFrame:
    """Sum of matched cell populations per hazard_id (null is one group)."""
    return matched.groupBy("hazard_id").agg(F.sum("population").alias("estimated_population_exposed"))


def event_disks(severe: DataFrame, km_per_ring: float = KM_PER_RING) -> DataFrame:
    """The distinct disks (center, k) of events that have an id and a
    position."""
    k = ring_count(F.col("affected_radius_km"), km_per_ring)
    return (severe.where(F.col("hazard_id").isNotNull() & valid_position(F.col("latitude"), F.col("longitude")) & (k >= 0))
                  .select(hex_cell(F.col("h3_index_res7")).alias("center"), k.alias("k")).distinct())


def people_around(disks: DataFrame, cells: DataFrame, year: int | None = None) -> DataFrame:
    """center, k and people of each disk; 0 where nobody lives.

    The inside of a disk is looked up in coarse cells, so a wide disk joins
    few rows."""
    found = (merged_disk_cells(disks).join(population_by_level(population_by_cell(cells, year)), "cell")
             .groupBy("center", "k").agg(F.sum("population").alias("people")))
    return disks.join(found, ["center", "k"], "left").select("center", "k", F.coalesce("people", F.lit(0.0)).alias("people"))


def attach_exposure(severe: DataFrame, cells: DataFrame | None, year: int | None = None,
                    km_per_ring: float = KM_PER_RING, materialize: bool = False, around: DataFrame | None = None) -> DataFrame:
    """Severe events with ``estimated_population_exposed`` (0 when no disk
    cell has population, and for events without an id).

    The events feed both the distinct-centre expansion and the join back;
    with ``materialize`` they are computed once and checkpointed to the
    shared checkpoint folder (use it when the events are computed from raw
    logs rather than read from a stored table).  ``around`` gives the people
    of each disk where they are known already; ``cells`` are not read then."""
    ev = (severe.withColumn("_center", hex_cell(F.col("h3_index_res7")))
                .withColumn("_k", ring_count(F.col("affected_radius_km"), km_per_ring)))
    if materialize:
        checkpoint_root(ev.sparkSession)
        ev = ev.checkpoint(eager=True)
    if around is None:
        around = people_around(event_disks(ev, km_per_ring), cells, year)
    per_center = around.select(F.col("center").alias("_center"), F.col("k").alias("_k"), F.col("people").alias("_exposed"))
    out = ev.join(per_center, ["_center", "_k"], "left")
    exposed = F.when(F.col("hazard_id").isNull(), F.lit(0.0)).otherwise(F.coalesce(F.col("_exposed"), F.lit(0.0)))
    return out.withColumn("estimated_population_exposed", exposed).drop("_center", "_k", "_exposed")


def event_exposure(events: DataFrame, cells: DataFrame | None, as_of: _dt.datetime | None = None,
                   levels=SEVERE_LEVELS, year: int | None = None, materialize: bool = False, around: DataFrame | None = None) -> DataFrame:
    """The exposure mart: every severe event with its estimated exposure and
    the build time."""
    cols = list(events.columns)
    out = attach_exposure(severe_events(events, levels), cells, year, materialize=materialize, around=around)
    return out.select(*cols, "estimated_population_exposed", as_of_lit(as_of).alias("_gold_updated_at"))


def exposure_by_year(events: DataFrame, cells: DataFrame, year: int = 2020, materialize: bool = False) -> DataFrame:
    """Exposure from one population year instead of the sum over years."""
    out = attach_exposure(severe_events(events), cells, year, materialize=materialize)
    return out.select("hazard_id", "hazard_type", "severity_level", "event_date",
                      F.lit(year).cast("int").alias("year"), "estimated_population_exposed")


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # least() skips nulls, so a missing coordinate must be kept apart
    return F.when(a.isNotNull(), F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a))))


# Bin sizes in degrees for the great-circle range join (about 111, 28 and
# 5.5 km of latitude): each event uses the finest bins that are at least as
# large as its radius, so it touches a few bins whose pixels are mostly
# near the circle.
RADIUS_BIN_DEGREES = (1.0, 0.25, 0.05)
KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0


def exposure_within_radius(severe: DataFrame, pixels: DataFrame, bin_degrees=RADIUS_BIN_DEGREES) -> DataFrame:
    """People within the affected radius by great-circle distance.

    A range join expressed as an equi-join on (bin level, latitude bin,
    longitude bin): pixels are bucketed at every level; each distinct
    (position, radius) picks the finest level whose bins are not smaller than
    its radius and lists the bins its bounding box touches (all longitudes
    near a pole, wrapping at the antimeridian), joins those bins' pixels and
    keeps the ones inside the circle.  Identical pixel positions are summed
    first."""
    levels = sorted(bin_degrees, reverse=True)
    rad = F.col("affected_radius_km")
    valid = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & rad.isNotNull()
    pts = severe.where(valid).select("latitude", "longitude", "affected_radius_km").distinct()
    level = F.lit(0)
    for i, deg in enumerate(levels):
        level = F.when(F.greatest(rad, F.lit(0.0)) <= deg * KM_PER_DEGREE, F.lit(i)).otherwise(level)
    size = F.element_at(F.array(*[F.lit(d) for d in levels]), level + 1)
    nbins = F.element_at(F.array(*[F.lit(int(round(360 / d))) for d in levels]), level + 1).cast("long")
    dlat = F.degrees(F.greatest(rad, F.lit(0.0)) / F.lit(EARTH_RADIUS_KM)) + F.lit(1e-6)
    lat_lo = F.floor((F.col("latitude") - dlat) / size)
    lat_hi = F.floor((F.col("latitude") + dlat) / size)
    max_abs_lat = F.least(F.lit(89.999999), F.abs(F.col("latitude")) + dlat)
    dlon = dlat / F.cos(F.radians(max_abs_lat))
    polar = (F.abs(F.col("latitude")) + dlat >= 90.0) | (dlon >= 180.0)
    lon_lo = F.when(polar, F.lit(0)).otherwise(F.floor((F.col("longitude") - dlon) / size))
    lon_hi = F.when(polar, nbins - 1).otherwise(F.floor((F.col("longitude") + dlon) / size))
    bins = (pts.withColumn("bin_level", level)
               .withColumn("lat_bin", F.explode(F.sequence(lat_lo.cast("long"), lat_hi.cast("long"))))
               .withColumn("_lon_raw", F.explode(F.sequence(lon_lo.cast("long"), lon_hi.cast("long"))))
               .withColumn("lon_bin", F.pmod(F.col("_lon_raw"), nbins))
               .drop("_lon_raw").distinct())
    located = (pixels.where(F.col("population").isNotNull() & F.col("latitude").isNotNull()
                            & F.col("longitude").isNotNull())
                     .groupBy(F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lng"))
                     .agg(F.sum("population").alias("p_pop")))
    per_level = F.explode(F.array(*[
        F.struct(F.lit(i).alias("bin_level"),
                 F.floor(F.col("p_lat") / deg).alias("lat_bin"),
                 F.pmod(F.floor(F.col("p_lng") / deg), F.lit(int(round(360 / deg)))).alias("lon_bin"))
        for i, deg in enumerate(levels)]))
    pix = located.select("p_lat", "p_lng", "p_pop", per_level.alias("b")).select(
        "p_lat", "p_lng", "p_pop", "b.bin_level", "b.lat_bin", "b.lon_bin")
    inside = (bins.join(pix, ["bin_level", "lat_bin", "lon_bin"], "inner")
                  .where(haversine_km(F.col("latitude"), F.col("longitude"), F.col("p_lat"), F.col("p_lng"))
                         <= F.col("affected_radius_km"))
                  .groupBy("latitude", "longitude", "affected_radius_km")
                  .agg(F.sum("p_pop").alias("_within")))
    out = severe.join(inside, ["latitude", "longitude", "affected_radius_km"], "left")
    within = F.when(valid, F.coalesce(F.col("_within"), F.lit(0.0)))
    return out.select("hazard_id", "affected_radius_km", within.alias("within_radius"))


def people_in_reach(severe: DataFrame, pixels: DataFrame, as_of: _dt.datetime | None = None, days: int = 7,
                    year: int = 2020, km_per_ring: float = KM_PER_RING) -> DataFrame:
    """People near severe events of the last ``days`` days, per hazard type and
    for 'all' types together.  Each person counts once per row, however many
    events reach them: the events' disks are merged into distinct cells before
    the population is joined."""
    end = as_of_lit(as_of)
    recent = severe.where((F.col("event_time") >= end - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("event_time") < end))
    recent = stored(recent.select("hazard_type", "latitude", "longitude", "h3_index_res7", "affected_radius_km"), "recent")
    each = F.explode(F.array("hazard_type", F.lit("all"))).alias("hazard_type")
    events = (recent.groupBy("hazard_type").agg(F.count(F.lit(1)).alias("events"))
              .union(recent.agg(F.lit("all"), F.count(F.lit(1)))))
    located = (recent.where(valid_position(F.col("latitude"), F.col("longitude")))
               .select("hazard_type", hex_cell(F.col("h3_index_res7")).alias("center"),
                       ring_count(F.col("affected_radius_km"), km_per_ring).alias("k")).distinct())
    disks = expand_disk_cells(located.select("center", "k").distinct())
    reached = located.join(disks, ["center", "k"]).select("cell", each).distinct()
    people = (reached.join(population_by_cell(population_cells(pixels), year), "cell")
              .groupBy(F.col("hazard_type").alias("_type")).agg(F.sum("population").alias("people")))
    return (events.join(people, F.col("hazard_type").eqNullSafe(F.col("_type")), "left")
            .select("hazard_type", "events", F.coalesce("people", F.lit(0.0)).alias("people")))


def places_hit(events: DataFrame, cells: DataFrame, year: int = 2020) -> DataFrame:
    """Inhabited cells that severe events reach: how many events, on how many
    days, of which kinds and when last.

    Events are counted per disk, date and kind before disks are expanded, so a
    long sequence at one place costs one disk, and no cell gathers its events
    in one task."""
    severe = severe_events(events)
    disks = (severe.withColumn("k", ring_count(F.col("affected_radius_km")))
             .where(valid_position(F.col("latitude"), F.col("longitude")) & (F.col("k") >= 0))
             .groupBy(hex_cell(F.col("h3_index_res7")).alias("center"), "k", "event_date", "hazard_type").agg(F.count(F.lit(1)).alias("n")))
    disks = stored(disks, "disks")
    inhabited = population_by_cell(cells, year).where(F.col("population") > 0)
    reached = expand_disk_cells(disks.select("center", "k").distinct()).join(inhabited, "cell")
    return (reached.join(disks, ["center", "k"]).groupBy("cell", "population", "event_date", "hazard_type").agg(F.sum("n").alias("n"))
            .groupBy("cell", "population")
            .agg(F.sum("n").alias("events"), F.countDistinct("event_date").alias("days"),
                 F.sort_array(F.collect_set("hazard_type")).alias("hazard_types"), F.max("event_date").alias("last_date"))
            .select(cell_hex(F.col("cell")).alias("h3_index_res7"), "population", "events", "days", "hazard_types", "last_date"))
