"""What was known about each hazard event, and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import stored
from .clean import FEEDS, bronze_projection, latest_by_key, valid_points
from .conform import stack_events

STATE = ("hazard_type", "severity_level", "severity_score", "event_time", "latitude", "longitude", "affected_radius_km", "status")


def _arrivals(source: str, raw: DataFrame) -> DataFrame:
    """Bronze rows of one feed, one for each event and ingestion time.

    Conforming passes the source's revision time through; here that column
    holds ``revision``, by which a later arrival can still be the older
    version, and the ingestion time ``valid_from``."""
    spec = FEEDS[source]
    keys, order, revision = spec.keys, spec.order, {"usgs": "updated_at", "openaq": "reading_time"}.get(source)
    if source == "openaq":      # readings of the same second share an id, and the later one counts
        raw = raw.withColumn("_second", F.date_trunc("second", "reading_time"))
        keys, order = ("location_id", "parameter", "_second"), ("reading_time", *order)
    rows = bronze_projection(source, latest_by_key(valid_points(raw, spec.id_col), (*keys, "_ingested_at"), order))
    revised = F.col(revision) if revision else F.lit(None).cast("timestamp_ntz")
    return rows.withColumn("updated_at" if source == "usgs" else "_ingested_at", F.struct(revised.alias("revision"), F.col("_ingested_at").alias("valid_from")))


def _beside(rows: DataFrame, name: str, value: Column, later: bool = False) -> DataFrame:
    """Adds the greatest value of an event's earlier rows, or the least of its
    later ones; null if there are none.

    The rows of a day are sorted together, and days are joined by one row each,
    so an event that every poll repeats is not sorted in one task."""
    best, of_two, turn = (F.min, F.least, Column.desc) if later else (F.max, F.greatest, Column.asc)
    before = lambda order, *keys: Window.partitionBy("hazard_id", *keys).orderBy(turn(F.col(order))).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("hazard_id", "day").agg(best(value).alias("_day"))
    days = days.select("hazard_id", "day", best("_day").over(before("day")).alias("_days"))
    return (rows.withColumn("_rows", best(value).over(before("valid_from", "day"))).join(days, ["hazard_id", "day"])
            .withColumn(name, of_two("_rows", "_days")).drop("_rows", "_days"))


def hazard_history(raws: dict[str, DataFrame]) -> DataFrame:
    """Every state that a hazard event went through, with the period in which
    it held: from the ingestion that brought it until that of the next state.

    ``raws`` maps feeds to their raw logs.  What was known at a moment T are
    the rows with valid_from <= T and valid_to null or later.  Repeated records
    and revisions that arrive after newer ones change nothing; a state that
    comes back gets a row of its own.  Events without an id are left out."""
    rows = (stack_events({source: _arrivals(source, raw) for source, raw in raws.items()}).where("hazard_id is not null")
            .select("hazard_id", "_source_updated_at.*", F.struct(*STATE).alias("state")).withColumn("day", F.to_date("valid_from")))
    current = _beside(stored(rows, "arrivals"), "newest", F.col("revision")).where("newest is null or revision >= newest")
    known = _beside(stored(current, "current"), "before", F.struct("valid_from", "state"))
    changes = stored(known.where(~F.col("before.state").eqNullSafe(F.col("state"))), "changes")
    return _beside(changes, "valid_to", F.col("valid_from"), later=True).select("hazard_id", "state.*", "valid_from", "valid_to")
