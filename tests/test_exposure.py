"""Exposure against a brute-force computation with the grid core, and the
laws the exposure and population tables obey."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from geohazard.functions import hexgrid as H
from geohazard.operators import exposure, grid
from geohazard.plans import batch


@pytest.fixture(scope="module")
def events(spark, sf):
    return batch.build_hazard_events(spark, sf).cache()


@pytest.fixture(scope="module")
def pixels(spark, sf):
    return batch.read_pixels(spark, sf).toPandas()


def _pop_per_cell(pix, year=None):
    p = pix if year is None else pix[pix.year == year]
    cells = H.latlng_to_cell(p.latitude.to_numpy(), p.longitude.to_numpy(), 7)
    table = {}
    for c, v in zip(cells, p.population.to_numpy()):
        if c < 0:
            continue
        table.setdefault(int(c), [])
        if not math.isnan(v):
            table[int(c)].append(v)
    return table


def _brute(severe_rows, table):
    out = {}
    for r in severe_rows:
        if r.hazard_id is None or r.affected_radius_km is None or r.latitude is None:
            out[r.hazard_id] = 0.0
            continue
        k = math.ceil(r.affected_radius_km / 5.2)
        owner, cells, _ = H.grid_disk([r.latitude], [r.longitude], [k], 7)
        out[r.hazard_id] = float(sum(sum(table[c]) for c in cells.tolist() if c in table))
    return out


@pytest.mark.parametrize("year", [None, 2020])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exposure_matches_brute_force(spark, data_dir, folder, year):
    sf = f"{data_dir}/{folder}"
    events = batch.build_hazard_events(spark, sf)
    pixels = batch.read_pixels(spark, sf).toPandas()
    cells = batch.build_population_cells(spark, sf)
    severe = exposure.severe_events(events)
    got = exposure.attach_exposure(severe, cells, year, materialize=True).select(
        "hazard_id", "estimated_population_exposed")
    got = {r[0]: r[1] for r in got.collect() if r[0] is not None}
    want = _brute([r for r in severe.collect() if r.hazard_id is not None], _pop_per_cell(pixels, year))
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-6)


def test_exposure_never_falls_as_radius_grows(spark, sf, events):
    cells = batch.build_population_cells(spark, sf)
    severe = exposure.severe_events(events).where(F.col("hazard_id").isNotNull())
    base = exposure.attach_exposure(severe, cells)
    wider = exposure.attach_exposure(severe.withColumn("affected_radius_km", F.col("affected_radius_km") * 1.6), cells)
    joined = base.select("hazard_id", F.col("estimated_population_exposed").alias("a")) \
        .join(wider.select("hazard_id", F.col("estimated_population_exposed").alias("b")), "hazard_id")
    assert joined.where(F.col("b") < F.col("a") - 1e-6).count() == 0


def test_population_cells_conserve_people(spark, sf, pixels):
    cells = batch.population_cells_job(spark, sf)
    total = cells.agg(F.sum("population")).first()[0]
    assert total == pytest.approx(float(np.nansum(pixels.population.to_numpy())), rel=1e-12)
    assert cells.groupBy("h3_index_res7", "year").count().where("count > 1").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_within_radius_matches_brute_force(spark, data_dir, folder):
    sf = f"{data_dir}/{folder}"
    events = batch.build_hazard_events(spark, sf)
    pixels = batch.read_pixels(spark, sf).toPandas()
    severe = exposure.severe_events(events)
    got = {r.hazard_id: r.within_radius
           for r in exposure.exposure_within_radius(severe, batch.read_pixels(spark, sf)).collect()}
    p = pixels[~pixels.population.isna()]
    plat, plng, pop = np.radians(p.latitude.to_numpy()), np.radians(p.longitude.to_numpy()), p.population.to_numpy()
    for r in severe.where(F.col("hazard_id").isNotNull()).collect():
        if r.latitude is None or r.affected_radius_km is None:
            assert got[r.hazard_id] is None
            continue
        la, lo = math.radians(r.latitude), math.radians(r.longitude)
        a = np.sin((plat - la) / 2) ** 2 + math.cos(la) * np.cos(plat) * np.sin((plng - lo) / 2) ** 2
        d = 2 * 6371.0088 * np.arcsin(np.sqrt(np.minimum(1.0, a)))
        assert got[r.hazard_id] == pytest.approx(float(pop[d <= r.affected_radius_km].sum()), abs=1e-6)


def test_disk_rows_and_distances(spark, events):
    severe = exposure.severe_events(events).where(F.col("hazard_id").isNotNull()).limit(20)
    disks = grid.expand_disk(severe).collect()
    by_event = {}
    for r in disks:
        by_event.setdefault(r.hazard_id, []).append(r)
    for rows in by_event.values():
        k = rows[0].k
        assert max(r.distance for r in rows) == k
        assert len({r.h3_index_res7 for r in rows}) == len(rows)
        assert all(len(r.h3_index_res7) == 15 for r in rows)


def test_merged_disks_hold_the_same_cells(spark):
    """Disks of several sizes, two of them around a pentagon, over a population
    that tells cells apart."""
    at = [(64.7, 10.5362), (64.7, 10.5362), (10.0, 20.0), (-33.0, 151.0), (50.0, 8.0), (0.0, 0.0)]
    cells = H.latlng_to_cell(np.array([a for a, _ in at]), np.array([b for _, b in at]), 7).tolist()
    centers = spark.createDataFrame(list(zip(cells, [30, 3, 40, 12, 1, 0])) + [(None, 4), (cells[0], None), (cells[0], -1)],
                                    "center long, k int")
    fine = grid.expand_disk_cells(centers).cache()
    everywhere = fine.select("cell").distinct().withColumn("population", F.pmod(F.hash("cell"), F.lit(1000)).cast("double"))
    want = fine.join(everywhere, "cell").groupBy("center", "k").agg(F.sum("population"), F.count("cell"))
    merged = grid.merged_disk_cells(centers).cache()
    got = merged.join(grid.population_by_level(everywhere), "cell").groupBy("center", "k").agg(F.sum("population"), F.count("cell"))
    want, got = ({(r[0], r[1]): (r[2], r[3]) for r in df.collect()} for df in (want, got))
    assert {d: people for d, (people, _) in got.items()} == {d: people for d, (people, _) in want.items()} and len(got) == 6
    assert got[cells[2], 40][1] < want[cells[2], 40][1] / 5
