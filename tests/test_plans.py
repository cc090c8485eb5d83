"""Plan shapes: no pair explosions, Python only for the grid, filters and
partition pruning reach the scans."""

import tempfile

from geohazard.operators import clean, exposure, marts
from geohazard.plans import batch
from geohazard.sources import lake


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_exposure_plan_has_no_pair_explosion_and_python_only_for_the_grid(spark, sf):
    plan = _plan(batch.build_event_exposure(spark, sf))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan
    python_nodes = [line for line in plan.splitlines() if "ArrowEvalPython" in line or "MapInArrow" in line]
    assert python_nodes
    assert all(("_cells_res7_res5" in n or "_cell_res7" in n or "_expand_batches" in n or "_merged_batches" in n) for n in python_nodes)


def test_marts_and_radius_exposure_plans(spark, sf):
    events = batch.build_hazard_events(spark, sf)
    for df in (marts.daily_summary(exposure.event_exposure(events, batch.build_population_cells(spark, sf))),
               exposure.exposure_within_radius(exposure.severe_events(events), batch.read_pixels(spark, sf))):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_bronze_scan_pushes_position_filters(spark, sf):
    plan = _plan(clean.bronze_usgs(batch.read_raw(spark, sf, "usgs")))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), IsNotNull(event_id)" in plan


def test_raw_scan_prunes_date_folders(spark, sf):
    root = tempfile.mkdtemp(prefix="scan-plan-") + "/raw"
    lake.raw_write(batch.read_raw(spark, sf, "usgs"), root, "usgs")
    plan = _plan(lake.raw_scan(spark, root, "usgs", "2026-12-01", "2026-12-07"))
    assert "PartitionFilters: [isnotnull(date" in plan and "2026-12-01" in plan
