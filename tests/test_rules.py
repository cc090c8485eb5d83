"""Scoring and shaping rules on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import Row

from geohazard.operators import conform, exposure, marts


def _bronze(spark, source, rows):
    from geohazard.operators import clean
    from geohazard.schemas import RAW_FEEDS
    raw = spark.createDataFrame(rows, RAW_FEEDS[source][1])
    return clean.bronze(source, raw)


T0 = dt.datetime(2026, 12, 1, 0, 0)


def test_usgs_bands_score_and_radius(spark):
    rows = [("a", "usgs", 7.0, "p", T0, T0, 1.0, 1.0, 10.0, None, "reviewed", "{}", T0),
            ("b", "usgs", 6.5, "p", T0, T0, 1.0, 1.0, None, None, "automatic", "{}", T0),
            ("c", "usgs", 4.5, "p", T0, T0, 1.0, 1.0, 100.0, None, "automatic", "{}", T0),
            ("d", "usgs", None, "p", T0, T0, 1.0, 1.0, 500.0, None, "automatic", "{}", T0),
            ("e", "usgs", -1.0, "p", T0, T0, 1.0, 1.0, 10.0, None, "automatic", "{}", T0)]
    out = {r.hazard_id: r for r in conform.conform_usgs(_bronze(spark, "usgs", rows)).collect()}
    assert (out["usgs_a"].severity_level, out["usgs_a"].severity_score, out["usgs_a"].affected_radius_km) == \
        ("critical", 100.0, 105.0)
    assert out["usgs_b"].severity_level == "high" and abs(out["usgs_b"].severity_score - 92.95) < 1e-9
    assert out["usgs_b"].affected_radius_km == 19.5
    assert out["usgs_c"].severity_level == "medium" and out["usgs_c"].affected_radius_km == 36.0
    assert out["usgs_d"].severity_level == "low" and out["usgs_d"].severity_score is None
    assert out["usgs_d"].affected_radius_km is None
    assert abs(out["usgs_e"].severity_score + 14.3) < 1e-9


def test_firms_time_and_grades(spark):
    d = dt.date(2026, 12, 1)
    rows = [("k1", "firms", 1.0, 1.0, 300.0, 150.0, "high", d, "5", "N", "D", "{}", T0),
            ("k2", "firms", 1.0, 1.0, 300.0, 50.0, "high", d, "930", "N", "D", "{}", T0),
            ("k3", "firms", 1.0, 1.0, 300.0, 50.0, "nominal", d, "", "N", "D", "{}", T0),
            ("k4", "firms", 1.0, 1.0, 300.0, 50.0, "h", d, "2561", "N", "D", "{}", T0),
            ("k5", "firms", 1.0, 1.0, 300.0, 50.0, "low", None, "1200", "N", "D", "{}", T0)]
    out = {r.hazard_id: r for r in conform.conform_firms(_bronze(spark, "firms", rows)).collect()}
    assert out["firms_k1"].severity_level == "critical" and out["firms_k1"].severity_score == 100.0
    assert out["firms_k1"].event_time == dt.datetime(2026, 12, 1, 0, 5)
    assert out["firms_k2"].event_time == dt.datetime(2026, 12, 1, 9, 30)
    assert out["firms_k3"].event_time == dt.datetime(2026, 12, 1, 0, 0) and out["firms_k3"].severity_level == "medium"
    assert out["firms_k4"].event_time is None and out["firms_k4"].severity_level == "low"
    assert out["firms_k5"].event_time is None
    harm = {r.hazard_id: r for r in conform.conform_firms(_bronze(spark, "firms", rows), True).collect()}
    assert harm["firms_k4"].severity_level == "high" and harm["firms_k4"].alert_level == "h"


def test_openaq_and_gdacs_scores(spark):
    t = dt.datetime(2026, 12, 1, 5, 0)
    rows = [(1, "openaq", "c", "IN", "pm25", 251.0, "u", t, 1.0, 1.0, "{}", T0),
            (1, "openaq", "c", "IN", "no2", 400.0, "u", t, 1.0, 1.0, "{}", T0),
            (2, "openaq", "c", "IN", "pm25", 10.0, "u", None, 1.0, 1.0, "{}", T0)]
    out = conform.conform_openaq(_bronze(spark, "openaq", rows)).collect()
    by = {(r.hazard_id): r for r in out}
    pm = by["openaq_1_pm25_20261201050000"]
    assert pm.severity_level == "critical" and round(pm.severity_score, 2) == 83.67
    assert by["openaq_1_no2_20261201050000"].severity_level == "low"
    assert by["openaq_1_no2_20261201050000"].severity_score == 100.0
    assert None in by
    g = [("1", "gdacs", "EQ", "Red", "n", t, 1.0, 1.0, "IND", 5, "{}", T0),
         ("2", "gdacs", "XX", "RED", "n", t, 1.0, 1.0, "IND", 5, "{}", T0),
         ("3", "gdacs", "TC", "green ", "n", t, 1.0, 1.0, "IND", 5, "{}", T0)]
    out = {r.hazard_id: r for r in conform.conform_gdacs(_bronze(spark, "gdacs", g)).collect()}
    assert (out["gdacs_1"].severity_level, out["gdacs_1"].severity_score, out["gdacs_1"].hazard_type) == \
        ("red", 90.0, "earthquake")
    assert out["gdacs_2"].severity_score == 5.0 and out["gdacs_2"].hazard_type == "unknown"
    assert out["gdacs_3"].severity_level == "green "
    harm = {r.hazard_id: r for r in conform.conform_gdacs(_bronze(spark, "gdacs", g), True).collect()}
    assert harm["gdacs_1"].severity_level == "critical" and harm["gdacs_3"].severity_level == "green "


def test_severe_filter_and_map_colours(spark):
    df = spark.createDataFrame([Row(hazard_id="a", severity_level="high", severity_score=1.5, latitude=0.0,
                                    longitude=0.0),
                                Row(hazard_id="b", severity_level="red", severity_score=None, latitude=0.0,
                                    longitude=0.0),
                                Row(hazard_id="c", severity_level=None, severity_score=2.0, latitude=0.0,
                                    longitude=0.0)])
    assert [r.hazard_id for r in exposure.severe_events(df).collect()] == ["a"]
    pts = {r.hazard_id: r for r in marts.alert_map_points(df).collect()}
    assert pts["a"].colour == "orange" and pts["a"].point_radius == 150.0
    assert pts["b"].colour is None and pts["b"].point_radius is None


def test_quake_revisions_against_pandas(spark, sf):
    from geohazard.plans import batch
    raw = batch.read_raw(spark, sf, "usgs")
    got = {r.event_id: r for r in marts.quake_revisions(raw).collect()}
    pdf = raw.toPandas()
    pdf = pdf[pdf.event_id.notna()]
    for eid, g in pdf.groupby("event_id"):
        g = g.sort_values(["updated_at", "_ingested_at", "raw_json"], na_position="first")
        r = got[eid]
        assert r.rows == len(g) and r.revisions == g.updated_at.nunique()
        first, last = g.magnitude.iloc[0], g.magnitude.iloc[-1]
        if first == first and last == last:
            assert abs(r.magnitude_change - (last - first)) < 1e-9


def test_hotspots_count_every_indexed_event(spark, sf):
    from pyspark.sql import functions as F
    from geohazard.plans import batch
    events = batch.build_hazard_events(spark, sf)
    spots = marts.hazard_hotspots(events)
    assert spots.agg(F.sum("events")).first()[0] == events.where(F.col("h3_index_res5").isNotNull()).count()
