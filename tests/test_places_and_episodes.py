"""Countries, burn areas, polluted spells, weather coverage and people in
reach, each against a plain computation over the same rows."""

import datetime as dt
import math

import numpy as np
import pytest

from geohazard.functions import hexgrid
from geohazard.operators import episodes, exposure, places
from geohazard.operators.components import components
from geohazard.plans import batch
from geohazard.session import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _km(lat, lng, lats, lngs):
    lat, lng, lats, lngs = map(np.radians, (lat, lng, lats, lngs))
    a = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lngs - lng) / 2) ** 2
    return 2 * 6371.0088 * np.arcsin(np.sqrt(np.minimum(1.0, a)))


def _country(areas, lat, lng):
    """Winding number of each ring around the point."""
    for area in areas:
        ring = area.ring or []
        if len(ring) < 3 or any(c is None or None in c for c in ring) or lat is None or lng is None:
            continue
        turn = 0.0
        for a, b in zip(ring, ring[1:] + ring[:1]):
            ax, ay, bx, by = a.longitude - lng, a.latitude - lat, b.longitude - lng, b.latitude - lat
            turn += math.atan2(ax * by - ay * bx, ax * bx + ay * by)
        if abs(turn) > math.pi:
            return area.country_iso3
    return None


@FOLDERS
def test_events_lie_in_the_country_whose_ring_winds_around_them(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = batch.event_countries_job(spark, base)
    assert got.count() == batch.build_hazard_events(spark, base).count()
    areas = read_table(spark, base, "country_areas").orderBy("area_id").collect()
    rows = got.select("latitude", "longitude", "country_iso3").distinct().collect()
    assert len({r[:2] for r in rows}) == len(rows) and any(r[2] for r in rows)
    for r in rows[::7]:
        assert r.country_iso3 == _country(areas, r.latitude, r.longitude), r


def test_odd_rings_hold_no_point_and_the_least_area_wins(spark):
    square = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    areas = spark.createDataFrame(
        [(3, "CCC", square), (2, "BBB", [(x / 2, y / 2) for x, y in square]), (1, "AAA", [*square, (None, 1.0)]),
         (0, "DDD", square[:2]), (-1, "EEE", None), (-2, "FFF", [])],
        "area_id long, country_iso3 string, ring array<struct<longitude: double, latitude: double>>")
    events = spark.createDataFrame([("a", 1.0, 1.0), ("a", 1.0, 1.0), (None, 3.0, 3.0), ("c", 9.0, 9.0), ("d", None, 1.0)],
                                   "hazard_id string, latitude double, longitude double")
    got = sorted((r.hazard_id or "", r.country_iso3) for r in places.event_countries(events, areas).collect())
    assert got == [("", "CCC"), ("a", "BBB"), ("a", "BBB"), ("c", None), ("d", None)]
    assert {r.country_iso3 for r in places.event_countries(events, areas.limit(0)).collect()} == {None}


def test_country_sums_equal_the_exposure_mart(spark, sf):
    got = batch.exposure_by_country_job(spark, sf).collect()
    mart = batch.build_event_exposure(spark, sf).select("estimated_population_exposed").collect()
    assert len({r[:2] for r in got}) == len(got)
    assert sum(r.event_count for r in got) == len(mart)
    assert sum(r.total_population_exposed for r in got) == pytest.approx(sum(r[0] for r in mart))


def _burned(fires):
    """Areas by walking from detection to detection."""
    fires = [f for f in fires if f.latitude or f.longitude]
    lat, lng = np.array([f.latitude for f in fires]), np.array([f.longitude for f in fires])
    left, out = np.ones(len(fires), bool), []
    for first in range(len(fires)):
        if not left[first]:
            continue
        left[first], todo, area = False, [first], []
        while todo:
            i = todo.pop()
            area.append(fires[i])
            near = np.flatnonzero(left & (_km(lat[i], lng[i], lat, lng) <= 2.0))
            left[near] = False
            todo.extend(near.tolist())
        days = [f.acq_date for f in area if f.acq_date]
        frp = [f.frp for f in area if f.frp is not None]
        out.append((min(f.event_id for f in area), len(area), min(days, default=None), max(days, default=None),
                    max(frp, default=None)))
    return sorted(out)


@FOLDERS
def test_burn_areas_of_the_feed(spark, data_dir, folder):
    fires = batch.bronze_firms_job(spark, f"{data_dir}/{folder}")
    assert sorted(map(tuple, episodes.burn_areas(fires).collect())) == _burned(fires.collect())


def test_burn_areas_over_chains_the_pole_and_the_date_line(spark):
    day = dt.date(2026, 12, 1)
    spots = [(10.0, 20.0 + 0.017 * i) for i in range(60)] + [(10.0, 22.0)]
    spots += [(0.0, 179.995), (0.0, -179.995), (89.995, 0.0), (89.995, 180.0), (0.0, 0.0), (10.0, 20.0), (-10.0, -20.0)]
    rng = np.random.default_rng(5)
    spots += [(50 + float(a), 60 + float(b)) for a, b in rng.random((600, 2)) * 0.6]
    fires = spark.createDataFrame([(f"f{i:03}", day if i % 3 else None, float(i) if i % 5 else None, *at)
                                   for i, at in enumerate(spots)],
                                  "event_id string, acq_date date, frp double, latitude double, longitude double")
    got = sorted(map(tuple, episodes.burn_areas(fires).collect()))
    assert got == _burned(fires.collect())
    assert ("f000", 61) in {g[:2] for g in got}
    assert episodes.burn_areas(fires.limit(0)).count() == 0


def _spells(readings):
    out, now = [], {}
    for r in sorted((r for r in readings if r.parameter == "pm25" and r.reading_time and (r.value or 0) > 0),
                    key=lambda r: r.reading_time):
        if r.value <= 150:
            now.pop(r.location_id, None)
        elif r.location_id in now:
            spell = now[r.location_id]
            spell[2:5] = r.reading_time, spell[3] + 1, max(spell[4], r.value)
        else:
            now[r.location_id] = [r.location_id, r.reading_time, r.reading_time, 1, r.value]
            out.append(now[r.location_id])
    return sorted(((*s, "critical" if s[4] > 250 else "high") for s in out), key=str)


@FOLDERS
def test_air_episodes_of_the_feed(spark, data_dir, folder):
    readings = batch.bronze_openaq_job(spark, f"{data_dir}/{folder}")
    assert sorted(map(tuple, episodes.air_episodes(readings).collect()), key=str) == _spells(readings.collect())


def test_air_episodes_go_on_over_midnight_and_silent_days(spark):
    at = lambda day, hour: dt.datetime(2026, 12, day, hour)
    rows = [(1, "pm25", at(1, 22), 160.0), (1, "pm25", at(1, 23), 0.0), (1, "pm25", at(4, 1), 260.0), (1, "pm25", at(5, 1), 150.0),
            (1, "pm25", at(6, 1), 151.0), (None, "pm25", at(1, 1), 200.0), (None, "pm25", at(2, 1), 200.0),
            (1, "pm10", at(2, 1), 9.0), (1, "pm25", None, 500.0), (2, "pm25", at(1, 1), None)]
    readings = spark.createDataFrame(rows, "location_id long, parameter string, reading_time timestamp_ntz, value double")
    got = sorted(map(tuple, episodes.air_episodes(readings).collect()), key=str)
    assert got == _spells(readings.collect()) and len(got) == 3
    assert (1, at(1, 22), at(4, 1), 2, 260.0, "critical") in got


@FOLDERS
def test_weather_of_events(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    events = batch.build_hazard_events(spark, base).select("hazard_id", "latitude", "longitude").collect()
    low = dt.datetime.min
    newest = {}
    for w in batch.read_raw(spark, base, "openmeteo").collect():
        rank = (w.fetched_at or low, w._ingested_at or low, *(-math.inf if v is None else v for v in (
            w.temperature_2m, w.relative_humidity, w.wind_speed_10m, w.wind_direction_10m, w.precipitation, w.weather_code,
            w.latitude, w.longitude)))
        if w.hazard_id is not None and (w.hazard_id not in newest or rank > newest[w.hazard_id][0]):
            newest[w.hazard_id] = rank, w
    want = []
    for e in events:
        w = newest.get(e.hazard_id, (None, None))[1]
        far = None if w is None or None in (w.latitude, w.longitude, e.latitude, e.longitude) else round(
            float(_km(e.latitude, e.longitude, w.latitude, w.longitude)), 4)
        want.append(str((e.hazard_id, w and w.fetched_at, w and w.temperature_2m, w and w.weather_code, far)))
    got = [str((r.hazard_id, r.fetched_at, r.temperature_2m, r.weather_code, None if r.distance_km is None else round(r.distance_km, 4)))
           for r in batch.hazard_event_weather_job(spark, base).collect()]
    assert sorted(got) == sorted(want)


@FOLDERS
def test_people_in_reach_count_once(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    severe = exposure.severe_events(batch.build_hazard_events(spark, base))
    end = dt.datetime(2027, 1, 1)
    recent = [e for e in severe.collect() if e.event_time and end - dt.timedelta(days=7) <= e.event_time < end]
    pixels = batch.read_pixels(spark, base).where("year = 2020").toPandas()
    cells = hexgrid.latlng_to_cell(pixels.latitude.to_numpy(), pixels.longitude.to_numpy(), 7)
    want = {}
    for kind in {e.hazard_type for e in recent} | {"all"}:
        mine = [e for e in recent if kind in ("all", e.hazard_type)]
        near = [e for e in mine if e.latitude is not None and e.affected_radius_km is not None]
        reached = hexgrid.grid_disk([e.latitude for e in near], [e.longitude for e in near],
                                    [math.ceil(e.affected_radius_km / 5.2) for e in near], 7)[1] if near else []
        want[kind] = len(mine), pytest.approx(float(np.nansum(pixels.population[np.isin(cells, reached)])))
    got = {r.hazard_type: (r.events, r.people) for r in batch.people_in_reach_job(spark, base).collect()}
    assert got == want
    none = exposure.people_in_reach(severe.limit(0), batch.read_pixels(spark, base)).collect()
    assert [tuple(r) for r in none] == [("all", 0, 0.0)]


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def test_cubes_of_fires_are_not_broadcast(spark, sf):
    areas = batch.burn_areas_job(spark, sf)
    assert "Broadcast" not in areas._jdf.queryExecution().executedPlan().toString()
