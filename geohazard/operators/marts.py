"""Gold marts and the dashboard queries over them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import as_of_instant, as_of_lit
from .clean import latest_by_key
from .exposure import haversine_km

DAILY_SUMMARY_KEYS = ["event_date", "hazard_type", "severity_level", "country_iso3"]
# Map colour of each severity level on the alert map.
LEVEL_COLOURS = {"critical": "red", "high": "orange", "medium": "yellow", "low": "green"}


def daily_summary(exposure: DataFrame) -> DataFrame:
    """Severe events per day, type, level and country (nulls form groups):
    count, max and mean score, people exposed and the sorted event ids."""
    return exposure.groupBy(*DAILY_SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("severity_score").alias("max_severity"),
        F.avg("severity_score").alias("avg_severity"),
        F.sum("estimated_population_exposed").alias("total_population_exposed"),
        F.sort_array(F.collect_list("hazard_id")).alias("hazard_ids"),
    )


def active_alerts(events: DataFrame, as_of: _dt.datetime | None = None, days: int = 7) -> DataFrame:
    """Active events of the last ``days`` days (no upper bound), any
    severity, highest score first and then by id."""
    since = as_of_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return most_severe_first(events.where((F.col("status") == "active") & (F.col("event_time") >= since)))


def most_severe_first(events: DataFrame) -> DataFrame:
    return events.orderBy(F.col("severity_score").desc_nulls_last(), F.col("hazard_id").asc_nulls_last())


def daily_event_counts(summary: DataFrame, as_of: _dt.datetime | None = None, days: int = 30) -> DataFrame:
    """Severe events per day and hazard type over the ``days`` days before
    the day of ``as_of``."""
    day = F.to_date(as_of_lit(as_of))
    return (summary.where((F.col("event_date") >= F.date_sub(day, days)) & (F.col("event_date") < day))
                   .groupBy("event_date", "hazard_type")
                   .agg(F.sum("event_count").cast("long").alias("event_count")))


def population_exposed_total(exposure: DataFrame, as_of: _dt.datetime | None = None, days: int = 7) -> DataFrame:
    """One row: people exposed by severe events of the last ``days`` days."""
    end = as_of_lit(as_of)
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    kept = exposure.where((F.col("event_time") >= start) & (F.col("event_time") < end))
    return kept.agg(F.sum("estimated_population_exposed").alias("total_exposed"),
                    F.count(F.lit(1)).alias("events"))


def top_exposed_events(exposure: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` events with the most people exposed (a top-k report)."""
    return (exposure.orderBy(F.col("estimated_population_exposed").desc_nulls_last(),
                             F.col("hazard_id").asc_nulls_last())
                    .limit(n)
                    .select("hazard_id", "event_date", "hazard_type", "place_name", "severity_score",
                            "estimated_population_exposed"))


def top_exposed_quakes(exposure: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earthquakes with the most people exposed."""
    return (exposure.orderBy(F.col("estimated_population_exposed").desc_nulls_last(),
                             F.col("hazard_id").asc_nulls_last())
                    .limit(n)
                    .select("hazard_id", "event_date", "place_name", "severity_level", "severity_score",
                            "affected_radius_km", "estimated_population_exposed"))


EXPORTED = ["event_date", "hazard_type", "place_name", "severity_level", "severity_score", "latitude", "longitude", "affected_radius_km",
            "estimated_population_exposed"]


def exported_state(exposure: DataFrame) -> DataFrame:
    """The columns of the exposure mart that mirrors hold, one row per event;
    of two rows with one id the later event counts."""
    known = exposure.where(F.col("hazard_id").isNotNull())
    return latest_by_key(known.select("hazard_id", "event_time", *EXPORTED), ["hazard_id"], ["event_time", *EXPORTED]).select("hazard_id", *EXPORTED)


def changed_exposure(last: DataFrame, current: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """What turns one exported state into another: events that were added,
    changed or removed, the last with the values they had.  Exposures less than
    ``tolerance`` apart are equal, since sums of doubles depend on their order."""
    old, new = F.struct(*(F.col(f"o.{c}") for c in EXPORTED)), F.struct(*(F.col(f"n.{c}") for c in EXPORTED))
    same = F.lit(True)
    for c in EXPORTED[:-1]:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    a, b = F.col(f"o.{EXPORTED[-1]}"), F.col(f"n.{EXPORTED[-1]}")
    same = same & (a.eqNullSafe(b) | F.coalesce(F.abs(a - b) < tolerance, F.lit(False)))
    change = F.when(F.col("o.hazard_id").isNull(), "added").when(F.col("n.hazard_id").isNull(), "removed").when(~same, "changed")
    return (last.alias("o").join(current.alias("n"), F.col("o.hazard_id") == F.col("n.hazard_id"), "full")
            .select(change.alias("change"), F.coalesce("n.hazard_id", "o.hazard_id").alias("hazard_id"),
                    F.when(F.col("n.hazard_id").isNull(), old).otherwise(new).alias("row"))
            .where(F.col("change").isNotNull()).select("change", "hazard_id", "row.*"))


def alert_map_points(alerts: DataFrame) -> DataFrame:
    """Map points: position, radius = score x 100 and colour by level."""
    colour = None
    for level, c in LEVEL_COLOURS.items():
        colour = F.when(F.col("severity_level") == level, c) if colour is None else \
            colour.when(F.col("severity_level") == level, c)
    return alerts.select("hazard_id", "latitude", "longitude",
                         (F.col("severity_score") * 100.0).alias("point_radius"), colour.alias("colour"))


def weather_requests(events: DataFrame) -> DataFrame:
    """Events to enrich with weather: a present id and known coordinates."""
    return (events.where(F.col("hazard_id").isNotNull() & (F.col("hazard_id") != "")
                         & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                  .select("hazard_id", "latitude", "longitude"))


WEATHER_MEASURES = ["temperature_2m", "relative_humidity", "wind_speed_10m", "wind_direction_10m",
                    "precipitation", "weather_code", "fetched_at"]


def weather_enrich(events: DataFrame, weather: DataFrame) -> DataFrame:
    """Each event with its latest weather observation (nulls if none)."""
    latest = latest_by_key(weather.select("hazard_id", "_ingested_at", *WEATHER_MEASURES),
                           ["hazard_id"], ["fetched_at", "_ingested_at"])
    latest = latest.select(F.col("hazard_id").alias("_wid"), *WEATHER_MEASURES)
    out = events.select("hazard_id", "source").join(latest, F.col("hazard_id") == F.col("_wid"), "left")
    return out.select("hazard_id", "source", *WEATHER_MEASURES)


def hazard_event_weather(events: DataFrame, weather: DataFrame) -> DataFrame:
    """Every event row with its latest weather observation and how far from the
    event that was taken.  Without an observation fetched_at and all measures
    are null, which shows what the enrichment misses."""
    measures = [m for m in WEATHER_MEASURES if m != "fetched_at"]
    latest = latest_by_key(weather.where(F.col("hazard_id").isNotNull()), ["hazard_id"],
                           ["fetched_at", "_ingested_at", *measures, "latitude", "longitude"])
    latest = latest.select(F.col("hazard_id").alias("_wid"), "fetched_at", *measures,
                           F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng"))
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lng"))
    return (events.join(latest, F.col("hazard_id") == F.col("_wid"), "left")
            .select("hazard_id", "source", "hazard_type", "severity_level", "event_time", "fetched_at", *measures,
                    distance.alias("distance_km")))


def recent_failures(runs: DataFrame, as_of: _dt.datetime | None = None, hours: int = 1) -> DataFrame:
    """Runs with status exactly 'ERROR' strictly within the last ``hours``;
    the failure alert fires when this is not empty."""
    since = as_of_instant(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (runs.where((F.col("status") == "ERROR") & (F.col("run_time") > since))
                .select("run_id", "job_name", "status", "run_time"))


# Reference SQL (DuckDB) of the failure alert over the run log.
RECENT_FAILURES_SQL = ("SELECT run_id, job_name, status, run_time FROM run_log WHERE status = 'ERROR' "
                       "AND run_time > TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 1 HOUR")



def quake_revisions(raw_usgs: DataFrame) -> DataFrame:
    """Revision history per earthquake: how many distinct revisions, first
    and latest revision time, and how the magnitude moved from the first to
    the latest revision (positions are not validated: this audits the feed)."""
    rows = raw_usgs.where(F.col("event_id").isNotNull())
    by_time = rows.groupBy("event_id").agg(
        F.count_distinct("updated_at").alias("revisions"),
        F.count(F.lit(1)).alias("rows"),
        F.min("updated_at").alias("first_revision_at"),
        F.max("updated_at").alias("latest_revision_at"),
        F.min_by("magnitude", F.struct("updated_at", "_ingested_at", "raw_json")).alias("first_magnitude"),
        F.max_by("magnitude", F.struct("updated_at", "_ingested_at", "raw_json")).alias("latest_magnitude"),
    )
    return by_time.withColumn("magnitude_change", F.col("latest_magnitude") - F.col("first_magnitude"))


def feed_freshness(raw_tables: dict, as_of: _dt.datetime | None = None) -> DataFrame:
    """Per feed: newest ingestion, its lag behind ``as_of`` in hours, and the
    rows ingested in the 24 hours before ``as_of``."""
    now = as_of_instant(as_of)
    out = None
    for source, df in raw_tables.items():
        part = df.agg(F.max("_ingested_at").alias("latest_ingested_at"),
                      F.count_if((F.col("_ingested_at") >= now - F.expr("INTERVAL 24 HOURS"))
                                 & (F.col("_ingested_at") < now)).alias("rows_last_24h"))
        part = part.select(F.lit(source).alias("source"), "latest_ingested_at",
                           ((F.unix_micros(now) - F.unix_micros(F.col("latest_ingested_at"))) / 3.6e9)
                           .alias("lag_hours"), "rows_last_24h")
        out = part if out is None else out.unionByName(part)
    return out


def hazard_hotspots(events: DataFrame) -> DataFrame:
    """Hazard events per resolution-5 cell and hazard type with their mean
    and maximum score: the coarse grid view of where hazards concentrate."""
    return (events.where(F.col("h3_index_res5").isNotNull())
                  .groupBy("h3_index_res5", "hazard_type")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.avg("severity_score").alias("avg_severity"),
                       F.max("severity_score").alias("max_severity")))
