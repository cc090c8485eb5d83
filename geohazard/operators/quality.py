"""Data-quality checks.  A check returns the offending rows; the report
counts failures per check in one aggregation pass per table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import as_of_lit

ACCEPTED_LEVELS = ("low", "medium", "high", "critical")


def check_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value lies outside [lo, hi]; a null value passes."""
    return df.where((F.col(col) < lo) | (F.col(col) > hi))


def check_not_null(df: DataFrame, cols=("hazard_id", "event_date")) -> DataFrame:
    """Rows missing a required value, with ``failed`` = the first missing column."""
    failed = None
    for c in cols:
        failed = F.when(F.col(c).isNull(), c) if failed is None else failed.when(F.col(c).isNull(), c)
    return df.withColumn("failed", failed).where(F.col("failed").isNotNull())


def check_unique(df: DataFrame, key: str = "hazard_id") -> DataFrame:
    """Non-null keys that occur in more than one row, with their count."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1))


def check_accepted(df: DataFrame, col: str = "severity_level", values=ACCEPTED_LEVELS) -> DataFrame:
    """Distinct non-null values outside the accepted set, with row counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
              .groupBy(col).agg(F.count(F.lit(1)).alias("n")))


def _counts(table: str, df: DataFrame, checks: dict) -> DataFrame:
    row = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    stacked = row.unpivot([], list(checks), "check_name", "failures")
    return stacked.select(F.lit(table).alias("table_name"), "check_name", F.col("failures").cast("long"))


def quality_report(bronze_tables: dict, events: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """One row per designed check: table, check, failing rows, check time."""
    lat, lng = F.col("latitude"), F.col("longitude")
    parts = [
        _counts("bronze_usgs", bronze_tables["usgs"],
                {"magnitude_range": (F.col("magnitude") < -2) | (F.col("magnitude") > 10)}),
        _counts("hazard_events", events, {
            "hazard_id_not_null": F.col("hazard_id").isNull(),
            "event_date_not_null": F.col("event_date").isNull(),
            "severity_accepted": F.col("severity_level").isNotNull() & ~F.col("severity_level").isin(*ACCEPTED_LEVELS),
            "latitude_range": (lat < -90) | (lat > 90),
            "longitude_range": (lng < -180) | (lng > 180),
        }),
        check_unique(events).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures"))
                            .select(F.lit("hazard_events").alias("table_name"),
                                    F.lit("hazard_id_unique").alias("check_name"), "failures"),
    ]
    for src in ("firms", "openaq"):
        parts.append(_counts(f"bronze_{src}", bronze_tables[src], {"zero_position": (lat == 0) & (lng == 0)}))
    for src in ("gdacs", "eonet"):
        parts.append(_counts(f"bronze_{src}", bronze_tables[src], {"empty_id": F.col("event_id") == ""}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("checked_at", as_of_lit(as_of))


def _count_by_source(tables: dict, alias: str) -> DataFrame:
    stacked = None
    for src, df in tables.items():
        part = df.select(F.lit(src).alias("source"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("source").agg(F.count(F.lit(1)).alias(alias))


FEED_ORDER = ("usgs", "gdacs", "firms", "openaq", "eonet")


def layer_counts(raw_tables: dict, bronze_tables: dict, events: DataFrame) -> DataFrame:
    """Row counts per feed in the raw, bronze and hazard-event layers."""
    spark = events.sparkSession
    feeds = spark.createDataFrame([(s,) for s in FEED_ORDER], "source string")
    raw = _count_by_source({s: raw_tables[s] for s in FEED_ORDER}, "raw_rows")
    brz = _count_by_source({s: bronze_tables[s] for s in FEED_ORDER}, "bronze_rows")
    silver = events.groupBy("source").agg(F.count(F.lit(1)).alias("silver_rows"))
    out = feeds.join(raw, "source", "left").join(brz, "source", "left").join(silver, "source", "left")
    def n(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")
    return out.select("source", n("raw_rows").alias("raw_rows"), n("bronze_rows").alias("bronze_rows"),
                      n("silver_rows").alias("silver_rows"), (n("raw_rows") - n("bronze_rows")).alias("dropped"))
