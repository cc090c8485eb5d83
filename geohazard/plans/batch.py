"""Batch jobs over a folder of feed tables.

Each job takes a SparkSession and the folder that holds the raw feed logs
(``raw_usgs.parquet`` ... ``population_pixels.parquet``, ``run_log.parquet``)
and returns a DataFrame.  Jobs compose the operators in ``geohazard.operators``;
they read only the columns they need and let Catalyst push filters into the
Parquet scans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, conform, episodes, exposure, grid, history, marts, nearby, places, quality
from ..schemas import RAW_FEEDS, RUN_LOG
from ..session import read_table, use_utc, work_dir
from ..sources import lake
from ..storage import stored

FEEDS = ("usgs", "gdacs", "firms", "openaq", "eonet")


def read_raw(spark: SparkSession, base: str, source: str) -> DataFrame:
    """A raw feed log read with its fixed schema."""
    table, schema = RAW_FEEDS[source]
    return spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{table}.parquet")


def read_pixels(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "worldpop")


def raw_tables(spark: SparkSession, base: str) -> dict:
    use_utc(spark)
    return {s: read_raw(spark, base, s) for s in FEEDS}


def bronze_tables(raws: dict) -> dict:
    return {s: clean.bronze(s, raws[s]) for s in raws}


def build_hazard_events(spark: SparkSession, base: str, as_of: _dt.datetime | None = None,
                        harmonize: bool = False) -> DataFrame:
    return conform.hazard_events(bronze_tables(raw_tables(spark, base)), as_of, harmonize)


def build_population_cells(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return grid.population_cells(read_pixels(spark, base))


def build_event_exposure(spark: SparkSession, base: str, as_of: _dt.datetime | None = None,
                         harmonize: bool = False) -> DataFrame:
    events = build_hazard_events(spark, base, as_of, harmonize)
    return exposure.event_exposure(events, build_population_cells(spark, base), as_of, materialize=True)


# --------------------------------------------------------------------------
# bronze
# --------------------------------------------------------------------------

def _bronze_job(feed: str):
    def job(spark, base):
        from .lake import refresh_bronze
        return refresh_bronze(spark, f"{work_dir(spark, 'bronze')}/bronze_{feed}", feed, raw_tables(spark, base)[feed])
    job.__name__ = f"bronze_{feed}_job"
    job.__doc__ = f"The {feed} raw log folded into its stored bronze table."
    return job


bronze_usgs_job = _bronze_job("usgs")
bronze_gdacs_job = _bronze_job("gdacs")
bronze_firms_job = _bronze_job("firms")
bronze_openaq_job = _bronze_job("openaq")
bronze_eonet_job = _bronze_job("eonet")


def valid_points_job(spark, base):
    return clean.valid_points(raw_tables(spark, base)["gdacs"], "event_id")


def latest_by_key_job(spark, base):
    spec = clean.FEEDS["openaq"]
    return clean.latest_by_key(raw_tables(spark, base)["openaq"], spec.keys, spec.order)


RAW_PREVIEW_SQL = ("SELECT * FROM raw_usgs ORDER BY event_id ASC NULLS FIRST, _ingested_at ASC, raw_json ASC "
                   "LIMIT 10")


def raw_preview_job(spark, base, n: int = 10):
    raw = raw_tables(spark, base)["usgs"]
    return raw.orderBy(F.col("event_id").asc_nulls_first(), F.col("_ingested_at").asc(),
                       F.col("raw_json").asc()).limit(n)


# --------------------------------------------------------------------------
# silver
# --------------------------------------------------------------------------

def _conform_job(source):
    def job(spark, base):
        raws = raw_tables(spark, base)
        return conform.CONFORM[source](clean.bronze(source, raws[source]))
    job.__name__ = f"conform_{source}_job"
    job.__doc__ = f"Bronze {source} rows shaped as hazard events."
    return job


conform_usgs_job = _conform_job("usgs")
conform_gdacs_job = _conform_job("gdacs")
conform_firms_job = _conform_job("firms")
conform_openaq_job = _conform_job("openaq")
conform_eonet_job = _conform_job("eonet")


def hazard_events_job(spark, base):
    """The raw logs folded into the stored bronze and hazard-event tables."""
    from .lake import refresh_events
    return refresh_events(spark, work_dir(spark, "hazard-events"), raw_tables(spark, base))


def harmonized_hazard_events_job(spark, base):
    return build_hazard_events(spark, base, harmonize=True)


def index_points_job(spark, base):
    raw = raw_tables(spark, base)["firms"]
    return grid.index_points(raw.select("event_id", "latitude", "longitude"))


def clustered_write_job(spark, base):
    """The hazard-event table written partitioned by event date and
    clustered by hazard type, read back."""
    events = build_hazard_events(spark, base)
    path = work_dir(spark, "hazard_events") + "/table"
    return lake.clustered_write(events, path, "event_date", ("hazard_type",))


# --------------------------------------------------------------------------
# grid and exposure
# --------------------------------------------------------------------------

def population_cells_job(spark, base):
    cells = build_population_cells(spark, base)
    return cells.select(grid.cell_hex(F.col("cell")).alias("h3_index_res7"), "year", "population")


def bronze_population_job(spark: SparkSession, base: str) -> DataFrame:
    """Population that is delivered per grid cell, stored with cell ids in one
    notation; exposure takes it in place of pixels."""
    use_utc(spark)
    path = work_dir(spark, "bronze-population")
    population = grid.keyed_population(read_table(spark, base, "population_h3"))
    lake.full_refresh(population, path)
    return lake.read_table(spark, path, population.schema)


def population_by_cell_job(spark, base):
    pop = grid.population_by_cell(build_population_cells(spark, base))
    return pop.select(grid.cell_hex(F.col("cell")).alias("h3_index_res7"), "population")


def severe_events_job(spark, base):
    return exposure.severe_events(build_hazard_events(spark, base))


def expand_disk_job(spark, base):
    return grid.expand_disk(exposure.severe_events(build_hazard_events(spark, base)))


def disk_population_job(spark, base):
    severe = exposure.severe_events(build_hazard_events(spark, base))
    return exposure.disk_population(severe, build_population_cells(spark, base))


def exposure_by_event_job(spark, base):
    return exposure.exposure_by_event(disk_population_job(spark, base))


def event_exposure_job(spark, base):
    """The exposure mart, rebuilt whole and written clustered by event date
    and hazard type; returns the stored table."""
    out = build_event_exposure(spark, base)
    path = work_dir(spark, "event_exposure") + "/table"
    return lake.clustered_write(out, path, "event_date", ("hazard_type",))


def exposure_by_year_job(spark, base, year: int = 2020):
    events = build_hazard_events(spark, base)
    return exposure.exposure_by_year(events, build_population_cells(spark, base), year, materialize=True)


def harmonized_exposure_job(spark, base):
    out = build_event_exposure(spark, base, harmonize=True)
    return out.select("hazard_id", "source", "severity_level", "affected_radius_km", "estimated_population_exposed")


def exposure_within_radius_job(spark, base):
    severe = exposure.severe_events(build_hazard_events(spark, base))
    return exposure.exposure_within_radius(severe, read_pixels(spark, base))


def top_exposed_quakes_job(spark, base, n: int = 10):
    """Which ten earthquakes exposed the most people, from raw revisions."""
    use_utc(spark)
    quakes = conform.hazard_events({"usgs": clean.bronze_usgs(read_raw(spark, base, "usgs"))})
    exp = exposure.event_exposure(quakes, build_population_cells(spark, base), materialize=True)
    return marts.top_exposed_quakes(exp, n)


# --------------------------------------------------------------------------
# gold marts and dashboard queries
# --------------------------------------------------------------------------

def daily_summary_job(spark, base):
    return marts.daily_summary(build_event_exposure(spark, base))


def active_alerts_job(spark, base):
    """Active alerts, stored in order; reading may mix files, so the order is
    restored."""
    path = work_dir(spark, "active-alerts") + "/table"
    lake.replace_table(marts.active_alerts(build_hazard_events(spark, base)), path)
    return marts.most_severe_first(lake.read_table(spark, path))


def daily_event_counts_job(spark, base):
    return marts.daily_event_counts(daily_summary_job(spark, base))


def population_exposed_total_job(spark, base):
    return marts.population_exposed_total(build_event_exposure(spark, base))


def top_exposed_events_job(spark, base):
    return marts.top_exposed_events(build_event_exposure(spark, base))


def alert_map_points_job(spark, base):
    return marts.alert_map_points(active_alerts_job(spark, base))


def weather_requests_job(spark, base):
    return marts.weather_requests(build_hazard_events(spark, base))


def weather_enrich_job(spark, base):
    events = build_hazard_events(spark, base)
    return marts.weather_enrich(events, read_raw(spark, base, "openmeteo"))


def hazard_event_weather_job(spark, base):
    """How well the weather observations cover the hazard events."""
    return marts.hazard_event_weather(build_hazard_events(spark, base), read_raw(spark, base, "openmeteo"))


def event_countries_job(spark, base):
    """The country each hazard event lies in."""
    events = build_hazard_events(spark, base).select("hazard_id", "source", "latitude", "longitude")
    return places.event_countries(stored(events, "events"), read_table(spark, base, "country_areas"))


def exposure_by_country_job(spark, base):
    """People exposed to severe events per country and day."""
    mart = build_event_exposure(spark, base).select("event_date", "latitude", "longitude", "estimated_population_exposed")
    return places.exposure_by_country(stored(mart, "exposure"), read_table(spark, base, "country_areas"))


def people_in_reach_job(spark, base, year: int = 2020):
    """People within reach of the last week's severe events, each counted once."""
    severe = exposure.severe_events(build_hazard_events(spark, base))
    return exposure.people_in_reach(severe, read_pixels(spark, base), year=year)


def places_hit_job(spark, base, year: int = 2020):
    """Inhabited places that severe events reach."""
    return exposure.places_hit(build_hazard_events(spark, base), build_population_cells(spark, base), year)


def backfill_windows_job(spark, base):
    """Periods that no successful poll of a feed covered."""
    from ..sources.feeds import backfill_windows
    use_utc(spark)
    return backfill_windows(read_table(spark, base, "feed_payloads"))


def burn_areas_job(spark, base):
    """Connected areas that burned."""
    return episodes.burn_areas(clean.bronze_firms(raw_tables(spark, base)["firms"]))


def air_episodes_job(spark, base):
    """Polluted spells per air-quality station."""
    return episodes.air_episodes(clean.bronze_openaq(raw_tables(spark, base)["openaq"]))


def quake_sequences_job(spark, base):
    """Main earthquakes and their aftershocks."""
    return nearby.quake_sequences(clean.bronze_usgs(raw_tables(spark, base)["usgs"]))


def smoke_readings_job(spark, base):
    """Fires that burned near each fine-particle reading in the day before."""
    raws = raw_tables(spark, base)
    return nearby.smoke_readings(clean.bronze_openaq(raws["openaq"]), clean.bronze_firms(raws["firms"]))


def disaster_incidents_job(spark, base):
    """Disasters, each counted once however many feeds report it.  Air quality
    is left out: its readings are measurements, not reports of a disaster."""
    events = build_hazard_events(spark, base, harmonize=True)
    return nearby.disaster_incidents(events.where("source != 'openaq'"))


def hazard_history_job(spark, base):
    """What was known about each hazard event at any moment."""
    return history.hazard_history(raw_tables(spark, base))


def publish_marts_job(spark, base):
    """Exports the exposure and daily-summary marts (not active alerts) as
    Snappy Parquet, each replacing its previous export."""
    exp = stored(build_event_exposure(spark, base), "exposure")
    root = work_dir(spark, "published")
    rows = [("event_exposure", lake.publish(exp, f"{root}/event_exposure")),
            ("daily_summary", lake.publish(marts.daily_summary(exp), f"{root}/daily_summary"))]
    return spark.createDataFrame(rows, "table_name string, rows long")


def feed_scope_job(spark, base, as_of: _dt.datetime | None = None):
    from ..sources.feeds import feed_scope
    return feed_scope(raw_tables(spark, base), as_of)


# --------------------------------------------------------------------------
# quality
# --------------------------------------------------------------------------

def check_range_job(spark, base):
    return quality.check_range(clean.bronze_usgs(raw_tables(spark, base)["usgs"]), "magnitude", -2.0, 10.0)


def check_not_null_job(spark, base):
    return quality.check_not_null(build_hazard_events(spark, base))


def check_unique_job(spark, base):
    return quality.check_unique(build_hazard_events(spark, base))


def check_accepted_job(spark, base):
    return quality.check_accepted(build_hazard_events(spark, base))


def quality_report_job(spark, base, as_of: _dt.datetime | None = None):
    """Runs every check and appends the results to the audit table."""
    raws = raw_tables(spark, base)
    brz = bronze_tables(raws)
    report = quality.quality_report(brz, conform.hazard_events(brz, as_of), as_of)
    path = work_dir(spark, "audit") + "/dq_results"
    lake.append_table(report, path)
    return spark.read.schema(report.schema).parquet(path)


def layer_counts_job(spark, base):
    raws = raw_tables(spark, base)
    brz = bronze_tables(raws)
    return quality.layer_counts(raws, brz, conform.hazard_events(brz))


def recent_failures_job(spark, base, as_of: _dt.datetime | None = None):
    use_utc(spark)
    runs = spark.read.schema(RUN_LOG).parquet(f"{base.rstrip('/')}/run_log.parquet")
    return marts.recent_failures(runs, as_of)


def quake_revisions_job(spark, base):
    return marts.quake_revisions(raw_tables(spark, base)["usgs"])


def feed_freshness_job(spark, base, as_of: _dt.datetime | None = None):
    return marts.feed_freshness(raw_tables(spark, base), as_of)


def hazard_hotspots_job(spark, base):
    return marts.hazard_hotspots(build_hazard_events(spark, base))
