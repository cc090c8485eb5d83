"""Bronze layer: validate positions, keep the latest version of each natural
key, and fold new batches into keyed tables.

Every feed log repeats records (overlapping polls, source revisions, exact
copies).  Bronze keeps one row per natural key:

* earthquakes: greatest ``updated_at`` (revision time), then ``_ingested_at``
* alerts, fires, natural events: greatest ``_ingested_at``
* air quality: greatest ``_ingested_at`` per (station, parameter, time)

with ``raw_json`` as the final tie-break, so the choice never depends on
file or partition order.  Positions are validated *before* choosing a
version, so an event whose newest revision has a broken position keeps its
newest valid one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import guard_union_partitioning


@dataclass(frozen=True)
class FeedSpec:
    """How one feed's raw log becomes its bronze table."""
    source: str
    raw_table: str
    bronze_table: str
    id_col: str
    keys: tuple
    order: tuple
    cluster_col: str


FEEDS = {
    "usgs": FeedSpec("usgs", "raw_usgs", "bronze_usgs", "event_id", ("event_id",),
                     ("updated_at", "_ingested_at", "raw_json"), "event_date"),
    "gdacs": FeedSpec("gdacs", "raw_gdacs", "bronze_gdacs", "event_id", ("event_id",),
                      ("_ingested_at", "raw_json"), "event_date"),
    "firms": FeedSpec("firms", "raw_firms", "bronze_firms", "event_id", ("event_id",),
                      ("_ingested_at", "raw_json"), "acq_date"),
    "openaq": FeedSpec("openaq", "raw_openaq", "bronze_openaq", "location_id",
                       ("location_id", "parameter", "reading_time"), ("_ingested_at", "raw_json"),
                       "reading_date"),
    "eonet": FeedSpec("eonet", "raw_eonet", "bronze_eonet", "event_id", ("event_id",),
                      ("_ingested_at", "raw_json"), "event_date"),
}


def valid_points(df: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Rows with a present id and a position inside [-90, 90] x [-180, 180]
    (bounds included; a null coordinate fails)."""
    return df.where(F.col(id_col).isNotNull()
                    & F.col("latitude").between(-90.0, 90.0)
                    & F.col("longitude").between(-180.0, 180.0))


def _desc(cols) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def latest_by_key(df: DataFrame, keys, order) -> DataFrame:
    """One row per key (nulls form their own group): the first row when
    ordered by ``order`` descending, nulls last.

    ``row_number() ... = 1`` is planned with a group limit on both sides of
    the shuffle, so a hot key is cut down to one row per map task before it
    is exchanged."""
    w = Window.partitionBy(*keys).orderBy(*_desc(order))
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def latest_revision(df: DataFrame) -> DataFrame:
    """Earthquakes: the revision with the greatest ``updated_at`` per event."""
    return latest_by_key(df, FEEDS["usgs"].keys, FEEDS["usgs"].order)


def latest_ingested(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Alerts, fires, natural events: the newest ingested row per id."""
    return latest_by_key(df, (key,), ("_ingested_at", "raw_json"))


def latest_reading(df: DataFrame) -> DataFrame:
    """Air quality: the newest ingested row per (station, parameter, time)."""
    return latest_by_key(df, FEEDS["openaq"].keys, FEEDS["openaq"].order)


def _ntz(c: str) -> Column:
    return F.col(c).cast("timestamp_ntz").alias(c)


def bronze_projection(source: str, raw: DataFrame) -> DataFrame:
    """Typed bronze columns of one feed; timestamps become UTC wall clock."""
    if source == "usgs":
        return raw.select("event_id", "source", "magnitude", "place", _ntz("event_time"), _ntz("updated_at"),
                          "latitude", "longitude", "depth_km", F.col("alert").alias("alert_level"), "status",
                          "raw_json", _ntz("_ingested_at"), F.to_date("event_time").alias("event_date"))
    if source == "gdacs":
        return raw.select("event_id", "source", "event_type", "alert_level", "event_name", _ntz("event_time"),
                          "latitude", "longitude", "country", "affected_population", "raw_json",
                          _ntz("_ingested_at"), F.to_date("event_time").alias("event_date"))
    if source == "firms":
        return raw.select("event_id", "source", "latitude", "longitude", "brightness", "frp", "confidence",
                          "acq_date", "acq_time", "satellite", "daynight", "raw_json", _ntz("_ingested_at"))
    if source == "openaq":
        return raw.select("location_id", "source", "city", "country", "parameter", "value", "unit",
                          _ntz("reading_time"), "latitude", "longitude", "raw_json", _ntz("_ingested_at"),
                          F.to_date("reading_time").alias("reading_date"))
    if source == "eonet":
        return raw.select("event_id", "source", "title", "category", "status", "latitude", "longitude",
                          F.col("event_date").cast("timestamp_ntz").alias("event_timestamp"), "raw_json",
                          _ntz("_ingested_at"), F.to_date("event_date").alias("event_date"))
    raise ValueError(f"unknown feed {source}")


def bronze(source: str, raw: DataFrame) -> DataFrame:
    """Bronze table of one feed from its typed raw log (full rebuild)."""
    spec = FEEDS[source]
    checked = valid_points(raw, spec.id_col)
    return bronze_projection(source, latest_by_key(checked, spec.keys, spec.order))


def bronze_usgs(raw: DataFrame) -> DataFrame:
    return bronze("usgs", raw)


def bronze_gdacs(raw: DataFrame) -> DataFrame:
    return bronze("gdacs", raw)


def bronze_firms(raw: DataFrame) -> DataFrame:
    return bronze("firms", raw)


def bronze_openaq(raw: DataFrame) -> DataFrame:
    return bronze("openaq", raw)


def bronze_eonet(raw: DataFrame) -> DataFrame:
    return bronze("eonet", raw)


# --------------------------------------------------------------------------
# incremental cuts and merges
# --------------------------------------------------------------------------

def high_water_mark(target: DataFrame | None, col: str = "_ingested_at"):
    """Newest ``col`` a table holds, as a Python value (None when empty)."""
    if target is None:
        return None
    return target.agg(F.max(col)).first()[0]


def since_high_water(df: DataFrame, target: DataFrame | None, col: str = "_ingested_at",
                     lookback_hours: float | None = None) -> DataFrame:
    """Rows of ``df`` strictly newer than the newest row of ``target``.
    An empty or missing target admits every row.

    ``lookback_hours`` re-reads an overlap before the mark so rows that
    arrive late are not lost; the keyed, version-aware upsert that follows
    makes the re-read rows harmless."""
    # as text, so the time zone of the driver's machine plays no part
    mark = None if target is None else target.agg(F.max(col).cast("string")).first()[0]
    if mark is None:
        return df
    bound = F.lit(mark).cast(df.schema[col].dataType)
    if lookback_hours:
        bound = bound - F.expr(f"INTERVAL {int(round(lookback_hours * 3600))} SECONDS")
    return df.where(F.col(col) > bound)


def since_source_high_water(df: DataFrame, marks: DataFrame, col: str = "_ingested_at") -> DataFrame:
    """Rows newer than their own feed's mark.  ``marks`` holds one row per
    feed (source, mark); a feed without a mark passes every row.  The marks
    table is bounded by the number of feeds, so it is broadcast."""
    m = marks.select(F.col("source").alias("_mark_source"), F.col("mark").alias("_mark"))
    joined = df.join(F.broadcast(m), df["source"] == m["_mark_source"], "left")
    return (joined.where(F.col("_mark").isNull() | (F.col(col) > F.col("_mark").cast(df.schema[col].dataType)))
                  .drop("_mark_source", "_mark"))


def null_safe_match(left: DataFrame, right: DataFrame, keys, prefix: str) -> Column:
    """Join condition on keys, which ``right`` has under a prefix; nulls are
    equal."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys])


def keyed_upsert(target: DataFrame, delta: DataFrame, keys, order) -> DataFrame:
    """Merge ``delta`` into ``target`` by key (compared null-safe).

    Target rows whose key is absent from the delta stay as they are; for a
    key present in both, the newer version by ``order`` wins, so an older
    delta row never replaces a newer one and replaying a delta changes
    nothing.  Columns present on one side only are kept, with nulls on the
    other side (schema evolution)."""
    keys = list(keys)
    guard_union_partitioning(target.sparkSession)
    dkeys = delta.select(*[F.col(k).alias(f"_dk_{k}") for k in keys]).distinct()
    on = null_safe_match(target, dkeys, keys, "_dk_")
    untouched = target.join(dkeys, on, "left_anti")
    touched = target.join(dkeys, on, "left_semi")
    merged = latest_by_key(touched.unionByName(delta, allowMissingColumns=True), keys, order)
    return untouched.unionByName(merged, allowMissingColumns=True)


def schema_append(target: DataFrame, delta: DataFrame, keys, order) -> DataFrame:
    """Upsert that also adds the delta's new columns; older rows read null."""
    out = keyed_upsert(target, delta, keys, order)
    cols = list(delta.columns) + [c for c in target.columns if c not in delta.columns]
    return out.select(*cols)


# --------------------------------------------------------------------------
# reference SQL (DuckDB dialect) of the bronze tables, over views named as
# the raw tables; tests compare the Spark jobs with it
# --------------------------------------------------------------------------

def _bronze_sql(table, id_col, keys, order, select):
    part = ", ".join(keys)
    order_by = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (f"SELECT {select} FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order_by}) AS rn "
            f"FROM {table} WHERE {id_col} IS NOT NULL AND latitude BETWEEN -90 AND 90 "
            f"AND longitude BETWEEN -180 AND 180) WHERE rn = 1")


BRONZE_USGS_SQL = _bronze_sql(
    "raw_usgs", "event_id", ["event_id"], ["updated_at", "_ingested_at", "raw_json"],
    "event_id, source, magnitude, place, timezone('UTC', event_time) AS event_time, "
    "timezone('UTC', updated_at) AS updated_at, latitude, longitude, depth_km, alert AS alert_level, status, "
    "raw_json, timezone('UTC', _ingested_at) AS _ingested_at, CAST(timezone('UTC', event_time) AS DATE) AS event_date")

BRONZE_GDACS_SQL = _bronze_sql(
    "raw_gdacs", "event_id", ["event_id"], ["_ingested_at", "raw_json"],
    "event_id, source, event_type, alert_level, event_name, timezone('UTC', event_time) AS event_time, latitude, "
    "longitude, country, affected_population, raw_json, timezone('UTC', _ingested_at) AS _ingested_at, "
    "CAST(timezone('UTC', event_time) AS DATE) AS event_date")

BRONZE_FIRMS_SQL = _bronze_sql(
    "raw_firms", "event_id", ["event_id"], ["_ingested_at", "raw_json"],
    "event_id, source, latitude, longitude, brightness, frp, confidence, acq_date, acq_time, satellite, daynight, "
    "raw_json, timezone('UTC', _ingested_at) AS _ingested_at")

BRONZE_OPENAQ_SQL = _bronze_sql(
    "raw_openaq", "location_id", ["location_id", "parameter", "reading_time"], ["_ingested_at", "raw_json"],
    "location_id, source, city, country, parameter, value, unit, timezone('UTC', reading_time) AS reading_time, "
    "latitude, longitude, raw_json, timezone('UTC', _ingested_at) AS _ingested_at, "
    "CAST(timezone('UTC', reading_time) AS DATE) AS reading_date")

BRONZE_EONET_SQL = _bronze_sql(
    "raw_eonet", "event_id", ["event_id"], ["_ingested_at", "raw_json"],
    "event_id, source, title, category, status, latitude, longitude, timezone('UTC', event_date) AS event_timestamp, "
    "raw_json, timezone('UTC', _ingested_at) AS _ingested_at, CAST(timezone('UTC', event_date) AS DATE) AS event_date")

VALID_POINTS_SQL = ("SELECT * FROM raw_gdacs WHERE event_id IS NOT NULL AND latitude BETWEEN -90 AND 90 "
                    "AND longitude BETWEEN -180 AND 180")

LATEST_READING_SQL = ("SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY location_id, "
                      "parameter, reading_time ORDER BY _ingested_at DESC, raw_json DESC) AS rn FROM raw_openaq) "
                      "WHERE rn = 1")

MAGNITUDE_OUT_OF_RANGE_SQL = f"SELECT * FROM ({BRONZE_USGS_SQL}) WHERE magnitude < -2 OR magnitude > 10"
