"""Silver layer: shape each bronze feed as hazard events and stack them.

Every feed maps onto one 19-column event: id, type, a severity level and a
0-100 score, time and date, position and grid cells, country, place,
affected radius, alert level, status, a semi-structured ``extra`` object
with feed-specific measures, and the source revision time.

``harmonize=True`` aligns the feeds' vocabularies (alert colours to levels,
feed statuses to ``active``, two-letter to three-letter countries, plural
categories to singular types, one-letter fire confidences); scores and radii
never change.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import as_of_lit

EVENT_COLUMNS = ["hazard_id", "source", "hazard_type", "severity_level", "severity_score", "event_time",
                 "event_date", "latitude", "longitude", "country_iso3", "place_name", "affected_radius_km",
                 "alert_level", "status", "extra", "_source_updated_at"]

HAZARD_EVENT_COLUMNS = ["hazard_id", "source", "hazard_type", "severity_level", "severity_score",
                        "event_time", "event_date", "latitude", "longitude", "h3_index_res7", "h3_index_res5",
                        "country_iso3", "place_name", "affected_radius_km", "alert_level", "status", "extra",
                        "_source_updated_at", "_updated_at"]

# GDACS event-type codes and the hazard types they stand for.
GDACS_TYPES = {"EQ": "earthquake", "TC": "tropical_cyclone", "FL": "flood", "VO": "volcano", "DR": "drought"}
# GDACS alert colours and their scores (exact, case-sensitive text).
GDACS_SCORES = {"Red": 90.0, "Orange": 60.0, "Green": 20.0}
# Harmonised vocabularies: alert colour -> level, feed status -> active,
# OpenAQ country code -> ISO3, EONET category -> hazard type, short fire grades.
HARMONIZED_LEVELS = {"red": "critical", "orange": "high", "green": "low"}
HARMONIZED_ACTIVE = ["automatic", "reviewed", "open"]
HARMONIZED_COUNTRIES = {"IN": "IND", "PK": "PAK", "BD": "BGD", "NP": "NPL", "LK": "LKA", "CN": "CHN"}
HARMONIZED_TYPES = {"wildfires": "wildfire", "volcanoes": "volcano", "floods": "flood"}
HARMONIZED_CONFIDENCE = {"h": "high", "n": "nominal", "l": "low"}


def _map(col: Column, mapping: dict, default: Column | None = None) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v)))
    return expr.otherwise(default if default is not None else col)


def _extra(*cols: str) -> Column:
    """Object of feed measures; null members are omitted."""
    return F.parse_json(F.to_json(F.struct(*[F.col(c) for c in cols]))).alias("extra")


def _cap100(x: Column) -> Column:
    # min(x, 100) that stays null for a null x
    return F.when(x.isNotNull(), F.least(x, F.lit(100.0)))


def _shape(df: DataFrame, **cols) -> DataFrame:
    return df.select(*[cols[c].alias(c) if c != "extra" else cols[c] for c in EVENT_COLUMNS])


def conform_usgs(bronze: DataFrame, harmonize: bool = False) -> DataFrame:
    mag = F.col("magnitude")
    depth = F.col("depth_km")
    status = F.col("status")
    if harmonize:
        status = F.when(status.isin(*HARMONIZED_ACTIVE), F.lit("active")).otherwise(status)
    return _shape(
        bronze,
        hazard_id=F.concat(F.lit("usgs_"), F.col("event_id")),
        source=F.lit("usgs"),
        hazard_type=F.lit("earthquake"),
        severity_level=F.when(mag >= 7, "critical").when(mag >= 6, "high").when(mag >= 4.5, "medium")
                        .otherwise("low"),
        severity_score=_cap100(mag * 14.3),
        event_time=F.col("event_time"),
        event_date=F.col("event_date"),
        latitude=F.col("latitude"),
        longitude=F.col("longitude"),
        country_iso3=F.lit(None).cast("string"),
        place_name=F.col("place"),
        affected_radius_km=F.when(depth < 70, mag * 15.0).when(depth < 300, mag * 8.0).otherwise(mag * 3.0),
        alert_level=F.col("alert_level"),
        status=status,
        extra=_extra("depth_km", "magnitude"),
        _source_updated_at=F.col("updated_at"),
    )


def conform_gdacs(bronze: DataFrame, harmonize: bool = False) -> DataFrame:
    level = F.lower(F.col("alert_level"))
    if harmonize:
        level = _map(level, HARMONIZED_LEVELS)
    return _shape(
        bronze,
        hazard_id=F.concat(F.lit("gdacs_"), F.col("event_id")),
        source=F.lit("gdacs"),
        hazard_type=_map(F.col("event_type"), GDACS_TYPES, F.lit("unknown")),
        severity_level=level,
        severity_score=_map(F.col("alert_level"), GDACS_SCORES, F.lit(5.0)),
        event_time=F.col("event_time"),
        event_date=F.col("event_date"),
        latitude=F.col("latitude"),
        longitude=F.col("longitude"),
        country_iso3=F.col("country"),
        place_name=F.col("event_name"),
        affected_radius_km=F.lit(None).cast("double"),
        alert_level=F.col("alert_level"),
        status=F.lit("active"),
        extra=_extra("affected_population"),
        _source_updated_at=F.col("_ingested_at"),
    )


def firms_event_time(acq_date: Column, acq_time: Column) -> Column:
    """Detection time: the date at HHMM of the zero-padded ``acq_time``;
    null when either part is missing or the time is invalid."""
    hhmm = F.lpad(acq_time, 4, "0")
    text = F.concat(F.date_format(acq_date, "yyyy-MM-dd"), F.lit(" "), F.substring(hhmm, 1, 2), F.lit(":"),
                    F.substring(hhmm, 3, 2))
    ok = hhmm.rlike("^[0-9]{4}$")
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm"))).cast("timestamp_ntz")


def conform_firms(bronze: DataFrame, harmonize: bool = False) -> DataFrame:
    conf = F.col("confidence")
    if harmonize:
        conf = _map(conf, HARMONIZED_CONFIDENCE)
    frp = F.col("frp")
    return _shape(
        bronze,
        hazard_id=F.concat(F.lit("firms_"), F.col("event_id")),
        source=F.lit("firms"),
        hazard_type=F.lit("wildfire"),
        severity_level=F.when((conf == "high") & (frp > 100), "critical").when(conf == "high", "high")
                        .when(conf == "nominal", "medium").otherwise("low"),
        severity_score=_cap100(frp),
        event_time=firms_event_time(F.col("acq_date"), F.col("acq_time")),
        event_date=F.col("acq_date"),
        latitude=F.col("latitude"),
        longitude=F.col("longitude"),
        country_iso3=F.lit(None).cast("string"),
        place_name=F.lit(None).cast("string"),
        affected_radius_km=F.lit(1.0),
        alert_level=F.col("confidence"),
        status=F.lit("active"),
        extra=_extra("brightness", "frp", "satellite"),
        _source_updated_at=F.col("_ingested_at"),
    )


def conform_openaq(bronze: DataFrame, harmonize: bool = False) -> DataFrame:
    value = F.col("value")
    pm25 = F.col("parameter") == "pm25"
    country = F.col("country")
    if harmonize:
        country = _map(country, HARMONIZED_COUNTRIES)
    return _shape(
        bronze,
        hazard_id=F.concat(F.lit("openaq_"), F.col("location_id").cast("string"), F.lit("_"), F.col("parameter"),
                           F.lit("_"), F.date_format("reading_time", "yyyyMMddHHmmss")),
        source=F.lit("openaq"),
        hazard_type=F.lit("air_quality"),
        severity_level=F.when(pm25 & (value > 250), "critical").when(pm25 & (value > 150), "high")
                        .when(pm25 & (value > 50), "medium").otherwise("low"),
        severity_score=_cap100(value / 3.0),
        event_time=F.col("reading_time"),
        event_date=F.to_date("reading_time"),
        latitude=F.col("latitude"),
        longitude=F.col("longitude"),
        country_iso3=country,
        place_name=F.col("city"),
        affected_radius_km=F.lit(10.0),
        alert_level=F.lit(None).cast("string"),
        status=F.lit("active"),
        extra=_extra("parameter", "value", "unit"),
        _source_updated_at=F.col("_ingested_at"),
    )


def conform_eonet(bronze: DataFrame, harmonize: bool = False) -> DataFrame:
    htype = F.lower(F.col("category"))
    status = F.col("status")
    if harmonize:
        htype = _map(htype, HARMONIZED_TYPES)
        status = F.when(status.isin(*HARMONIZED_ACTIVE), F.lit("active")).otherwise(status)
    return _shape(
        bronze,
        hazard_id=F.concat(F.lit("eonet_"), F.col("event_id")),
        source=F.lit("eonet"),
        hazard_type=htype,
        severity_level=F.lit("medium"),
        severity_score=F.lit(50.0),
        event_time=F.col("event_timestamp"),
        event_date=F.to_date("event_timestamp"),
        latitude=F.col("latitude"),
        longitude=F.col("longitude"),
        country_iso3=F.lit(None).cast("string"),
        place_name=F.col("title"),
        affected_radius_km=F.lit(20.0),
        alert_level=F.lit(None).cast("string"),
        status=status,
        extra=_extra("title", "category"),
        _source_updated_at=F.col("_ingested_at"),
    )


CONFORM = {"usgs": conform_usgs, "gdacs": conform_gdacs, "firms": conform_firms,
           "openaq": conform_openaq, "eonet": conform_eonet}


def stack_events(bronze_tables: dict, harmonize: bool = False) -> DataFrame:
    """Union of the conformed feeds (no grid cells yet)."""
    parts = [CONFORM[s](bronze_tables[s], harmonize) for s in CONFORM if s in bronze_tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hazard_events(bronze_tables: dict, as_of: _dt.datetime | None = None, harmonize: bool = False) -> DataFrame:
    """The unified hazard-event table: stacked feeds, indexed once on the H3
    grid after the union, stamped with the transform time."""
    from .grid import index_points
    events = stack_events(bronze_tables, harmonize)
    indexed = index_points(events, "latitude", "longitude")
    return indexed.withColumn("_updated_at", as_of_lit(as_of)).select(*HAZARD_EVENT_COLUMNS)
