"""Aftershocks and smoke against plain loops over all pairs."""

import datetime as dt
import math

import numpy as np
import pytest

from geohazard.operators import nearby
from geohazard.plans import batch

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _km(lat, lng, lats, lngs):
    a, b, c, d = map(np.radians, (lat, lng, np.asarray(lats, float), np.asarray(lngs, float)))
    h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * 6371.0088 * np.arcsin(np.sqrt(np.minimum(1.0, h)))


def _sequences(quakes):
    known = [q for q in quakes if q.magnitude is not None and q.event_time is not None]
    lats, lngs = [q.latitude for q in known], [q.longitude for q in known]
    radius = [q.magnitude * (3 if q.depth_km is None or q.depth_km >= 300 else 15 if q.depth_km < 70 else 8) for q in known]
    parent = {}
    for q in known:
        near = np.flatnonzero(_km(q.latitude, q.longitude, lats, lngs) <= np.array(radius))
        older = [known[i] for i in near if known[i].magnitude > q.magnitude
                 and dt.timedelta(0) < q.event_time - known[i].event_time <= dt.timedelta(days=30)]
        if older:
            parent[q.event_id] = min(older, key=lambda p: (-p.magnitude, p.event_time, p.event_id.encode())).event_id
    out = []
    for q in quakes:
        root = q.event_id
        while root in parent:
            root = parent[root]
        out.append((q.event_id, parent.get(q.event_id), root))
    return sorted(out)


@FOLDERS
def test_sequences_of_the_feed(spark, data_dir, folder):
    quakes = batch.bronze_usgs_job(spark, f"{data_dir}/{folder}")
    assert sorted(map(tuple, nearby.quake_sequences(quakes).collect())) == _sequences(quakes.collect())


def test_sequences_over_months_poles_and_the_date_line(spark):
    """A chain longer than one window, near and across the edges of the map."""
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    rows = [("main", 8.0, day(0), 10.0, 179.9, 10.0), ("b", 7.0, day(30), 10.0, -179.9, 10.0), ("c", 6.0, day(55), 10.3, -179.6, 10.0),
            ("late", 6.5, day(61), 10.0, 179.9, 10.0), ("same time", 5.0, day(0), 10.0, 179.9, 10.0), ("equal", 8.0, day(2), 10.0, 179.9, 10.0),
            ("pole", 6.0, day(1), 89.9, 0.0, 10.0), ("pole 2", 5.0, day(2), 89.9, 180.0, 400.0), ("weak", -1.0, day(3), 89.9, 0.0, None),
            ("no size", None, day(3), 10.0, 179.9, 10.0), ("no time", 4.0, None, 10.0, 179.9, 10.0), ("huge", 2000.0, day(-5), 0.0, 0.0, 1.0)]
    extra = ", place string, event_date date, alert_level string, status string, updated_at timestamp_ntz"
    quakes = spark.createDataFrame([(*r, None, None, None, None, None) for r in rows],
                                   "event_id string, magnitude double, event_time timestamp_ntz, latitude double, longitude double, depth_km double" + extra)
    for some in (quakes, quakes.where("event_id != 'huge'")):
        assert sorted(map(tuple, nearby.quake_sequences(some).collect())) == _sequences(some.collect())
    got = {r.event_id: r for r in nearby.quake_sequences(quakes.where("event_id != 'huge'")).collect()}
    assert (got["c"].parent_id, got["c"].sequence_id, got["pole 2"].parent_id) == ("b", "main", "pole")
    assert nearby.quake_sequences(quakes.limit(0)).isEmpty()


def _smoke(readings, fires):
    fires = [(f, dt.datetime.combine(f.acq_date, dt.time(int(f.acq_time.zfill(4)[:2]), int(f.acq_time.zfill(4)[2:])))) for f in fires
             if f.acq_date and f.acq_time and f.acq_time.isdigit() and len(f.acq_time) <= 4 and int(f.acq_time) // 100 < 24 and int(f.acq_time) % 100 < 60
             and (f.latitude or f.longitude)]
    lats, lngs = [f.latitude for f, _ in fires], [f.longitude for f, _ in fires]
    times, power = np.array([t for _, t in fires], "datetime64[us]"), np.array([f.frp for f, _ in fires], float)
    out = {}
    for r in readings:
        if r.parameter != "pm25" or r.reading_time is None or not (r.value or 0) > 0:
            continue
        if not (r.latitude or r.longitude):
            out[r.location_id, r.reading_time] = r.value, None, None, None
            continue
        km, gap = _km(r.latitude, r.longitude, lats, lngs), np.datetime64(r.reading_time, "us") - times
        near = (km <= 100) & (gap >= np.timedelta64(0)) & (gap < np.timedelta64(24, "h"))
        out[r.location_id, r.reading_time] = (r.value, int(near.sum()), pytest.approx(float(power[near].sum())),
                                              pytest.approx(float(km[near].min()), abs=1e-4) if near.any() else None)
    return out


@FOLDERS
def test_smoke_near_readings(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    readings, fires = batch.bronze_openaq_job(spark, base), batch.bronze_firms_job(spark, base)
    rows = nearby.smoke_readings(readings, fires).collect()
    got = {(r.location_id, r.reading_time): (r.value, r.fires, r.total_frp, r.nearest_km) for r in rows}
    assert len(got) == len(rows) > 0 and got == _smoke(readings.collect(), fires.collect())
    assert math.isclose(sum(r.fires or 0 for r in nearby.smoke_readings(readings, fires.limit(0)).collect()), 0)


def test_parents_are_found_in_steps(spark, data_dir, monkeypatch):
    """However few quakes are looked at first, the parents are the same."""
    monkeypatch.setattr(nearby, "STRONGEST", 5)
    quakes = batch.bronze_usgs_job(spark, f"{data_dir}/sf0.01")
    assert sorted(map(tuple, nearby.quake_sequences(quakes).collect())) == _sequences(quakes.collect())
