"""Places hit, poll gaps, exported changes and daily summaries against plain
Python."""

import datetime as dt
import json
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geohazard.operators import exposure, grid, marts
from geohazard.plans import batch
from geohazard.plans import lake as lakeplan


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def events(request, spark, data_dir):
    return batch.build_hazard_events(spark, f"{data_dir}/{request.param}").cache()


@pytest.fixture(scope="module")
def cells(spark, sf):
    return batch.build_population_cells(spark, sf).cache()


def test_places_hit_match_a_loop_over_disks(events, cells):
    severe = exposure.severe_events(events)
    people = {r.h3: r.population for r in grid.population_by_cell(cells, 2020).where("population > 0")
              .select(grid.cell_hex(F.col("cell")).alias("h3"), "population").collect()}
    # the disks of single events, told apart by a number in place of their id
    numbered = [(i, r) for i, r in enumerate(severe.collect())]
    ids = severe.sparkSession.createDataFrame([(str(i), r.h3_index_res7, r.affected_radius_km, r.latitude, r.longitude) for i, r in numbered],
                                              "hazard_id string, h3_index_res7 string, affected_radius_km double, latitude double, longitude double")
    hits = defaultdict(list)
    for r in grid.expand_disk(ids).select("hazard_id", "h3_index_res7").collect():
        if r.h3_index_res7 in people:
            hits[r.h3_index_res7].append(numbered[int(r.hazard_id)][1])
    got = {r.h3_index_res7: r for r in exposure.places_hit(events, cells).collect()}
    assert got.keys() == hits.keys() and len(got) > 10
    for cell, found in hits.items():
        dates = {e.event_date for e in found} - {None}
        want = (people[cell], len(found), len(dates), sorted({e.hazard_type for e in found} - {None}), max(dates, default=None))
        assert tuple(got[cell])[1:] == want


def test_exported_changes_turn_one_state_into_the_next(spark, events, cells):
    root = tempfile.mkdtemp(prefix="changes-")
    mart = exposure.event_exposure(events, cells).cache()
    part = F.pmod(F.hash("hazard_id"), F.lit(5))
    first = mart.where(part != 0)
    second = mart.where(part != 1).withColumn("severity_score", F.when(part == 2, F.lit(None)).otherwise(F.col("severity_score"))) \
        .withColumn("estimated_population_exposed", F.col("estimated_population_exposed") + 0.0001)
    state = {}
    for step, now in enumerate((first, second, second)):
        changes = lakeplan.publish_changes(spark, now, root).collect()
        assert len({r.hazard_id for r in changes}) == len(changes) and (step < 2 or not changes)
        for r in changes:
            assert (r.change == "added") == (r.hazard_id not in state)
            if r.change == "removed":
                assert state.pop(r.hazard_id)[:-1] == tuple(r)[2:-1]
            else:
                state[r.hazard_id] = tuple(r)[2:]
        want = {r.hazard_id: tuple(r)[1:] for r in marts.exported_state(now).collect()}
        assert state.keys() == want.keys()
        assert all(a[:-1] == want[k][:-1] and a[-1] == pytest.approx(want[k][-1], abs=0.001) for k, a in state.items())


def test_daily_summary_matches_plain_python(events, cells):
    mart = exposure.event_exposure(events, cells).cache()
    groups = defaultdict(list)
    for r in mart.collect():
        groups[r.event_date, r.hazard_type, r.severity_level, r.country_iso3].append(r)
    got = marts.daily_summary(mart).collect()
    assert len(got) == len(groups)
    for r in got:
        found = groups[tuple(r)[:4]]
        scores = [e.severity_score for e in found if e.severity_score is not None]
        assert r.event_count == len(found) and r.max_severity == max(scores, default=None)
        assert r.avg_severity == (pytest.approx(sum(scores) / len(scores)) if scores else None)
        assert r.total_population_exposed == pytest.approx(sum(e.estimated_population_exposed for e in found))
        assert r.hazard_ids == sorted(e.hazard_id for e in found if e.hazard_id is not None)
    top = [r.hazard_id for r in marts.top_exposed_events(mart).collect()]
    by_people = sorted(mart.collect(), key=lambda e: (-e.estimated_population_exposed, e.hazard_id is None, e.hazard_id or ""))
    assert top == [e.hazard_id for e in by_people[:10]]
    end = dt.datetime(2027, 1, 1)
    recent = [e for e in by_people if e.event_time and end - dt.timedelta(days=7) <= e.event_time < end]
    total = marts.population_exposed_total(mart).first()
    assert total.events == len(recent) and (total.total_exposed or 0) == pytest.approx(sum(e.estimated_population_exposed for e in recent))
