"""Fixed schemas of the raw feed logs, the landing table and the audit tables.

Raw files are always read with these schemas, never inferred, so a file that
lacks a column reads it as null and extra columns are ignored."""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType, VariantType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_USGS = _s(("event_id", StringType()), ("source", StringType()), ("magnitude", DoubleType()),
              ("place", StringType()), ("event_time", TimestampType()), ("updated_at", TimestampType()),
              ("latitude", DoubleType()), ("longitude", DoubleType()), ("depth_km", DoubleType()),
              ("alert", StringType()), ("status", StringType()), ("raw_json", StringType()),
              ("_ingested_at", TimestampType()))

RAW_GDACS = _s(("event_id", StringType()), ("source", StringType()), ("event_type", StringType()),
               ("alert_level", StringType()), ("event_name", StringType()), ("event_time", TimestampType()),
               ("latitude", DoubleType()), ("longitude", DoubleType()), ("country", StringType()),
               ("affected_population", LongType()), ("raw_json", StringType()),
               ("_ingested_at", TimestampType()))

RAW_FIRMS = _s(("event_id", StringType()), ("source", StringType()), ("latitude", DoubleType()),
               ("longitude", DoubleType()), ("brightness", DoubleType()), ("frp", DoubleType()),
               ("confidence", StringType()), ("acq_date", DateType()), ("acq_time", StringType()),
               ("satellite", StringType()), ("daynight", StringType()), ("raw_json", StringType()),
               ("_ingested_at", TimestampType()))

RAW_OPENAQ = _s(("location_id", LongType()), ("source", StringType()), ("city", StringType()),
                ("country", StringType()), ("parameter", StringType()), ("value", DoubleType()),
                ("unit", StringType()), ("reading_time", TimestampType()), ("latitude", DoubleType()),
                ("longitude", DoubleType()), ("raw_json", StringType()), ("_ingested_at", TimestampType()))

RAW_EONET = _s(("event_id", StringType()), ("source", StringType()), ("title", StringType()),
               ("category", StringType()), ("status", StringType()), ("latitude", DoubleType()),
               ("longitude", DoubleType()), ("event_date", TimestampType()), ("raw_json", StringType()),
               ("_ingested_at", TimestampType()))

RAW_WEATHER = _s(("hazard_id", StringType()), ("source", StringType()), ("latitude", DoubleType()),
                 ("longitude", DoubleType()), ("temperature_2m", DoubleType()),
                 ("relative_humidity", DoubleType()), ("wind_speed_10m", DoubleType()),
                 ("wind_direction_10m", DoubleType()), ("precipitation", DoubleType()),
                 ("weather_code", IntegerType()), ("fetched_at", TimestampType()),
                 ("_ingested_at", TimestampType()))

POPULATION_PIXELS = _s(("latitude", DoubleType()), ("longitude", DoubleType()),
                       ("population", DoubleType()), ("year", IntegerType()))

# feed name -> (raw table name, raw schema)
RAW_FEEDS = {
    "usgs": ("raw_usgs", RAW_USGS),
    "gdacs": ("raw_gdacs", RAW_GDACS),
    "firms": ("raw_firms", RAW_FIRMS),
    "openaq": ("raw_openaq", RAW_OPENAQ),
    "eonet": ("raw_eonet", RAW_EONET),
    "openmeteo": ("raw_weather", RAW_WEATHER),
    "worldpop": ("population_pixels", POPULATION_PIXELS),
}

LANDING = _s(("source", StringType()), ("raw_file_name", StringType()), ("raw_row_number", LongType()),
             ("raw_value", VariantType()), ("_loaded_at", TimestampType()))

RUN_LOG = _s(("run_id", LongType()), ("job_name", StringType()), ("status", StringType()),
             ("run_time", TimestampType()), ("duration_s", DoubleType()), ("message", StringType()))
