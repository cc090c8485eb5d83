"""Which country an event lies in, from the borders rather than from what the
feeds send, and exposure per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Points and areas meet in bins of this many degrees.
BIN_DEGREES = 1.0


def _borders(ring: Column) -> Column:
    """The edges of a ring as an array of (x1, y1, x2, y2), each from its lower
    end.  Neighbours that share an edge get it with the same numbers, so a
    point beside it lies in exactly one of them."""
    def edge(i: Column) -> Column:
        a, b = ring[i], ring[F.pmod(i + 1, F.size(ring))]
        ends = F.array_sort(F.array(F.struct(a["latitude"].alias("y"), a["longitude"].alias("x")),
                                    F.struct(b["latitude"].alias("y"), b["longitude"].alias("x"))))
        return F.struct(ends[0]["x"].alias("x1"), ends[0]["y"].alias("y1"),
                        ends[1]["x"].alias("x2"), ends[1]["y"].alias("y2"))
    return F.transform(F.sequence(F.lit(0), F.size(ring) - 1), edge)


def _inside(x: Column, y: Column, edges: Column) -> Column:
    """Whether a ray from the point to the east crosses an odd number of edges."""
    def crossed(e: Column) -> Column:
        at = e["x1"] + F.try_divide((e["x2"] - e["x1"]) * (y - e["y1"]), e["y2"] - e["y1"])
        return (e["y1"] <= y) & (y < e["y2"]) & (x < at)
    return F.size(F.filter(edges, crossed)) % 2 == 1


def _bins(low: Column, high: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / BIN_DEGREES), F.floor(high / BIN_DEGREES)))


def event_countries(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Every event row with ``country_iso3``, the code of the area that holds
    its position: of several areas that with the least area_id, and null
    outside all areas.

    ``areas`` has area_id, country_iso3 and ring, an array of corners in plain
    degrees.  A ring with fewer than three corners or with a null in it holds
    no point.  Each distinct position is looked up once, only against areas
    whose bounding box touches its bin."""
    corner_missing = F.exists("ring", lambda c: c["longitude"].isNull() | c["latitude"].isNull())
    drawn = areas.where((F.size("ring") >= 3) & ~corner_missing)
    xs, ys = F.col("ring")["longitude"], F.col("ring")["latitude"]
    drawn = (drawn.select("area_id", F.col("country_iso3").alias("_country"), _borders(F.col("ring")).alias("edges"),
                          F.array_min(xs).alias("west"), F.array_max(xs).alias("east"),
                          F.array_min(ys).alias("south"), F.array_max(ys).alias("north"))
             .withColumn("bin_x", _bins(F.col("west"), F.col("east")))
             .withColumn("bin_y", _bins(F.col("south"), F.col("north")))
             # a ray to the east only meets edges of its own latitude
             .withColumn("edges", F.filter("edges", lambda e: (e["y2"] >= F.col("bin_y") * BIN_DEGREES) & (e["y1"] <= (F.col("bin_y") + 1) * BIN_DEGREES))))
    points = events.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng")).dropna().distinct()
    points = (points.withColumn("bin_x", F.floor(F.col("_lng") / BIN_DEGREES))
              .withColumn("bin_y", F.floor(F.col("_lat") / BIN_DEGREES)))
    found = (points.join(drawn, ["bin_x", "bin_y"])
             .where(_inside(F.col("_lng"), F.col("_lat"), F.col("edges")))
             .groupBy("_lat", "_lng").agg(F.min_by("_country", "area_id").alias("country_iso3")))
    return (events.drop("country_iso3")
            .join(found, (F.col("latitude") == F.col("_lat")) & (F.col("longitude") == F.col("_lng")), "left")
            .drop("_lat", "_lng"))


def exposure_by_country(exposure: DataFrame, areas: DataFrame) -> DataFrame:
    """Event rows and people exposed per event date and country.  Events
    without a date or outside all areas form groups of their own, so the sums
    equal those of the exposure mart."""
    return (event_countries(exposure, areas).groupBy("event_date", "country_iso3")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.sum("estimated_population_exposed").alias("total_population_exposed")))
