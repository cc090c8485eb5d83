"""What was known when, and disasters that several feeds report."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from geohazard.operators import history, nearby
from geohazard.plans import batch
from geohazard.schemas import RAW_FEEDS

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _km(lat, lng, lats, lngs):
    a, b, c, d = map(np.radians, (lat, lng, lats, lngs))
    h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * 6371.0088 * np.arcsin(np.sqrt(np.minimum(1.0, h)))


def _incidents(events, reach=100, hours=24):
    """Incidents by walking from report to report."""
    lat, lng = (np.array([e[c] for e in events], float) for c in ("latitude", "longitude"))
    time = np.array([e.event_time for e in events], "datetime64[us]")
    source, kind = (np.array([e[c] or "" for e in events]) for c in ("source", "hazard_type"))
    usable = ((lat != 0) | (lng != 0)) & ~np.isnat(time) & (kind != "")
    left, out = np.ones(len(events), bool), []
    for first in range(len(events)):
        if not left[first]:
            continue
        left[first], found, todo = False, [], [first]
        while todo:
            i = todo.pop()
            found.append(events[i])
            if usable[i]:
                near = left & usable & (kind == kind[i]) & (source != source[i]) & (np.abs(time - time[i]) <= np.timedelta64(hours, "h"))
                near = np.flatnonzero(near)
                near = near[_km(lat[i], lng[i], lat[near], lng[near]) <= reach]
                left[near] = False
                todo.extend(near)
        times = [e.event_time for e in found if e.event_time]
        out.append((min((e.hazard_id for e in found), key=str.encode), found[0].hazard_type, sorted({e.source for e in found}), len(found),
                    min(times, default=None), max(times, default=None), max((e.severity_score for e in found if e.severity_score is not None), default=None)))
    return sorted(out, key=lambda r: r[0])


@FOLDERS
def test_incidents_of_the_feeds(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = sorted(map(tuple, batch.disaster_incidents_job(spark, base).collect()))
    events = batch.build_hazard_events(spark, base, harmonize=True).where("source != 'openaq'").select(
        "hazard_id", "source", "hazard_type", "event_time", "latitude", "longitude", "severity_score").collect()
    assert got == _incidents(events)
    assert folder == "odd" or any(len(r[2]) > 1 for r in got)


def test_incidents_form_chains_within_bounds(spark):
    at = lambda hours: dt.datetime(2026, 11, 1) + dt.timedelta(hours=hours)
    rows = [("usgs_1", "usgs", "earthquake", at(0), 10.0, 179.9, 1.0), ("gdacs_1", "gdacs", "earthquake", at(24), 10.0, -179.9, None),
            ("usgs_2", "usgs", "earthquake", at(48), 10.5, -179.5, 3.0),                 # only through the alert
            ("gdacs_2", "gdacs", "earthquake", at(24.01), 10.0, 179.0, 5.0),             # too late for the first
            ("usgs_3", "usgs", "earthquake", at(0), 10.0, 179.9, 9.0),                   # same place as usgs_1, same source
            ("gdacs_3", "gdacs", "flood", at(0), 10.0, 179.9, 9.0), ("eonet_1", "eonet", None, at(0), 10.0, 179.9, 9.0),
            ("eonet_2", "eonet", "earthquake", None, 10.0, 179.9, 9.0), ("eonet_3", "eonet", "flood", at(0), 0.0, 0.0, 9.0),
            ("gdacs_4", "gdacs", "flood", at(0), 0.0, 0.0, 9.0), *[(f"firms_{i}", "firms", "wildfire", at(i), 50.0, i / 50, None) for i in range(60)],
            ("eonet_4", "eonet", "wildfire", at(30), 50.1, 0.5, 50.0)]
    events = spark.createDataFrame(rows, "hazard_id string, source string, hazard_type string, event_time timestamp_ntz, latitude double, longitude double, severity_score double")
    got = sorted(map(tuple, nearby.disaster_incidents(events).collect()))
    assert got == _incidents(events.collect())
    sizes = {r[0]: r[3] for r in got}
    assert sizes["gdacs_1"] == 4 and sizes["gdacs_2"] == 1 and sizes["eonet_4"] == 50
    assert nearby.disaster_incidents(events.limit(0)).isEmpty()


@FOLDERS
def test_history_gives_what_was_known_at_a_moment(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = batch.hazard_history_job(spark, base).cache()
    assert got.count() == got.select("hazard_id", "valid_from").distinct().count() > 0
    for moment in ("2026-10-20 07:30:00", "2026-12-01 00:00:00", "2027-03-01 00:00:00"):
        at = F.lit(moment).cast("timestamp_ntz")
        known = got.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        raws = {s: df.where(F.col("_ingested_at") <= F.lit(moment).cast("timestamp")) for s, df in batch.raw_tables(spark, base).items()}
        events = batch.conform.hazard_events(batch.bronze_tables(raws)).where("hazard_id is not null")
        want = {}
        for r in events.select("hazard_id", *history.STATE).collect():
            if r.hazard_id not in want or (want[r.hazard_id].event_time or dt.datetime.min) < (r.event_time or dt.datetime.min):
                want[r.hazard_id] = r
        assert {r.hazard_id: r for r in known.select("hazard_id", *history.STATE).collect()} == want


def test_history_of_single_events(spark):
    at = lambda day, hour=0: dt.datetime(2026, 11, day, hour, tzinfo=dt.timezone.utc)
    schema = RAW_FEEDS["usgs"][1]
    def quake(event, magnitude, updated, ingested):
        values = {"event_id": event, "source": "usgs", "magnitude": magnitude, "updated_at": updated, "_ingested_at": ingested, "latitude": 1.0,
                  "longitude": 1.0, "depth_km": 10.0, "event_time": at(1), "raw_json": f"{magnitude} {updated}"}
        return tuple(values.get(c) for c in schema.fieldNames())
    rows = [quake("a", 5.0, at(1), at(1, 1)), quake("a", 5.0, at(1), at(1, 1)), quake("a", 5.0, at(1), at(3)),     # repeated
            quake("a", 6.0, at(2), at(4)), quake("a", 5.5, at(1, 5), at(5)),                                       # an old revision comes late
            quake("a", 5.0, at(6), at(6)), quake("a", 7.0, at(7), at(6, 2)), quake("a", 7.5, at(8), at(6, 2)),    # back to the first state; two at once
            quake("b", None, None, at(2)), quake("b", 1.0, at(1), at(3)), quake("b", 2.0, None, at(4)), quake(None, 1.0, at(1), at(1))]
    raw = spark.createDataFrame(rows, schema)
    got = sorted((r.hazard_id[5:], r.valid_from.day, r.valid_from.hour, r.severity_score and round(r.severity_score / 14.3, 1), r.valid_to and r.valid_to.day)
                 for r in history.hazard_history({"usgs": raw}).collect())
    assert got == [("a", 1, 1, 5.0, 4), ("a", 4, 0, 6.0, 6), ("a", 6, 0, 5.0, 6), ("a", 6, 2, 7.0, None), ("b", 2, 0, None, 3), ("b", 3, 0, 1.0, None)]
    assert history.hazard_history({"usgs": raw.limit(0)}).isEmpty()


def test_copies_of_reports_are_not_broadcast(spark, monkeypatch):
    """Reports copied to all cubes around them are many times their table."""
    at = dt.datetime(2026, 1, 1)
    events = spark.createDataFrame([("usgs_1", "usgs", "earthquake", at, 10.0, 10.0, 1.0), ("gdacs_1", "gdacs", "earthquake", at, 10.7, 10.0, 1.0)],
                                   "hazard_id string, source string, hazard_type string, event_time timestamp_ntz, latitude double, longitude double, severity_score double")
    plans, components = [], nearby.components
    def seen(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return components(links)
    monkeypatch.setattr(nearby, "components", seen)
    assert [r.events for r in nearby.disaster_incidents(events).collect()] == [2]
    assert len(plans) == 1 and "Broadcast" not in plans[0]
