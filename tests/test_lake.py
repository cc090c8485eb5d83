"""Keyed upserts, versioned writes, landing loads and the lake runs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from geohazard.operators import clean
from geohazard.plans import batch
from geohazard.plans import lake as lakeplan
from geohazard.sources import lake

UTC = dt.timezone.utc


def _sorted(df):
    return sorted(df.collect(), key=repr)


def _assert_same_rows(got, want, what=None):
    """Equal rows, but sums of doubles may depend on their order."""
    exact = [c for c, kind in want.dtypes if kind != "double"]
    order = lambda df: sorted(df.collect(), key=lambda r: (repr([r[c] for c in exact]), *(r[c] or 0.0 for c, k in want.dtypes if k == "double")))
    got, want_rows = order(got), order(want)
    assert len(got) == len(want_rows), what
    for a, b in zip(got, want_rows):
        for c in want.columns:
            assert a[c] == b[c] or isinstance(a[c], float) and a[c] == pytest.approx(b[c], rel=1e-9), (what, c, a, b)


@pytest.mark.parametrize("feed", ["usgs", "gdacs", "openaq"])
@pytest.mark.parametrize("cut", ["2026-10-20", "2026-12-01", "2026-12-28"])
def test_upsert_of_any_split_equals_full_rebuild(spark, data_dir, feed, cut):
    for folder in ("sf0.01", "odd"):
        raw = batch.read_raw(spark, f"{data_dir}/{folder}", feed)
        spec = clean.FEEDS[feed]
        mark = F.lit(dt.datetime.fromisoformat(cut).replace(tzinfo=UTC))
        before, after = raw.where(F.col("_ingested_at") < mark), raw.where(F.col("_ingested_at") >= mark)
        merged = clean.keyed_upsert(clean.bronze(feed, before), clean.bronze(feed, after), spec.keys, spec.order)
        full = clean.bronze(feed, raw)
        assert _sorted(merged) == _sorted(full)
        # the delta replayed, and an older delta applied after a newer table, change nothing
        again = clean.keyed_upsert(merged, clean.bronze(feed, after), spec.keys, spec.order)
        older = clean.keyed_upsert(full, clean.bronze(feed, before), spec.keys, spec.order)
        assert _sorted(again) == _sorted(full) and _sorted(older) == _sorted(full)


def test_landing_load_row_numbers_and_values(spark, sf):
    folder = tempfile.mkdtemp(prefix="landing-") + "/usgs"
    raw = batch.read_raw(spark, sf, "usgs")
    raw.repartition(3).write.parquet(folder)
    landed = lake.landing_load(spark, folder, "usgs")
    assert landed.count() == raw.count()
    assert landed.groupBy("raw_file_name", "raw_row_number").count().where("count > 1").count() == 0
    assert landed.agg(F.min("raw_row_number")).first()[0] == 1
    assert _sorted(lake.from_landing(landed, "usgs")) == _sorted(raw)
    again = lake.landing_backfill(spark, folder, "usgs", landed)
    assert again.count() == 0


def test_refresh_over_batches_equals_rebuild(spark, sf):
    root = tempfile.mkdtemp(prefix="lake-")
    raw_root, inc, full = root + "/raw", root + "/inc", root + "/full"
    cuts = [None, dt.datetime(2026, 11, 20, tzinfo=UTC), dt.datetime(2026, 12, 15, tzinfo=UTC), None]
    folders = {s: f"{raw_root}/source={s}" for s in ("usgs", "gdacs", "firms", "openaq", "eonet", "worldpop")}
    batch.read_pixels(spark, sf).write.parquet(folders["worldpop"])
    for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        for s in ("usgs", "gdacs", "firms", "openaq", "eonet"):
            df = batch.read_raw(spark, sf, s)
            if lo is not None:
                df = df.where(F.col("_ingested_at") >= F.lit(lo))
            if hi is not None:
                df = df.where(F.col("_ingested_at") < F.lit(hi))
            lake.raw_write(df, raw_root, s)
        lakeplan.land_raw_folder(spark, raw_root, inc, folders, dt.datetime(2026, 12, 31, 20 + i))
        lakeplan.refresh(spark, inc)
    lakeplan.land_raw_folder(spark, raw_root, full, folders)
    lakeplan.rebuild(spark, full)
    for table in ("bronze_usgs", "bronze_openaq", "hazard_events", "event_exposure", "daily_summary"):
        a = lake.read_table(spark, f"{inc}/{table}")
        b = lake.read_table(spark, f"{full}/{table}")
        _assert_same_rows(a.drop("extra"), b.drop("extra"), table)


def test_late_lookback_rereads_an_overlap(spark, sf):
    raw = batch.read_raw(spark, sf, "usgs")
    cut = F.lit(dt.datetime(2026, 12, 1, tzinfo=UTC))
    target = clean.bronze_usgs(raw.where(F.col("_ingested_at") < cut))
    strict = clean.since_high_water(raw, target)
    overlap = clean.since_high_water(raw, target, lookback_hours=6)
    mark = target.agg(F.max("_ingested_at")).first()[0]
    assert strict.where(F.col("_ingested_at").cast("timestamp_ntz") <= F.lit(mark)).count() == 0
    assert overlap.count() >= strict.count()
    spec = clean.FEEDS["usgs"]
    merged = clean.keyed_upsert(target, clean.bronze_usgs(overlap), spec.keys, spec.order)
    assert _sorted(merged) == _sorted(clean.bronze_usgs(raw))


def test_stream_dedup_drops_poll_repeats(spark, sf):
    from geohazard.schemas import RAW_USGS
    from geohazard.streaming.jobs import stream_dedup
    root = tempfile.mkdtemp(prefix="dedup-")
    raw = batch.read_raw(spark, sf, "usgs")
    raw.unionByName(raw).repartition(4).write.parquet(root + "/in")
    out = stream_dedup(spark.readStream.schema(RAW_USGS).parquet(root + "/in"), ["event_id", "updated_at",
                                                                               "raw_json"], "1 hour")
    q = (out.writeStream.format("parquet").option("path", root + "/out")
            .option("checkpointLocation", root + "/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(root + "/out")
    assert got.count() == raw.select("event_id", "updated_at", "raw_json").distinct().count()


def test_raw_append_catalog_table(spark, sf):
    root = tempfile.mkdtemp(prefix="rawtable-")
    raw = batch.read_raw(spark, sf, "gdacs")
    lake.raw_append(raw, "raw_gdacs_log", root, "gdacs")
    lake.raw_append(raw, "raw_gdacs_log", root, "gdacs")
    assert spark.table("raw_gdacs_log").count() == 2 * raw.count()
    assert lake.raw_scan(spark, root, "gdacs").count() == 2 * raw.count()


def test_population_keyed_by_cell_feeds_exposure(spark, sf):
    from geohazard.operators import exposure, grid
    names = ["608692970719281151", "872830828FFFFFF", "872830828ffffff ", "872830828ffffff\n", "x", "", None, "000000000000000001"]
    table = spark.createDataFrame([(n, float(i), 2020) for i, n in enumerate(names)], "h3_index_res7 string, population double, year int")
    keyed = grid.keyed_population(table)
    got = {r.population: r.h3_index_res7 for r in keyed.collect()}
    assert [got[i] for i in range(8)] == ["872830828ffffff"] * 2 + [None] * 5 + ["000000000000001"]
    pixels = batch.build_population_cells(spark, sf)
    same = pixels.select(F.lower(F.hex("cell")).alias("h3_index_res7"), "population", "year")
    events = batch.build_hazard_events(spark, sf)
    totals = [exposure.event_exposure(events, cells).agg(F.sum("estimated_population_exposed")).first()[0] for cells in (pixels, same)]
    assert totals[0] > 0 and abs(totals[0] - totals[1]) < 1e-6 * totals[0]


def test_late_rows_within_the_overlap_are_read_again(spark, sf):
    path = tempfile.mkdtemp(prefix="overlap-") + "/bronze"
    raw = batch.read_raw(spark, sf, "openaq").where("_ingested_at < '2026-12-01'").cache()
    newest = clean.bronze_openaq(raw).agg(F.max("_ingested_at").cast("string")).first()[0]
    before = F.lit(newest).cast("timestamp") - F.expr("INTERVAL 48 HOURS")
    early = raw.where((F.col("_ingested_at") <= before - F.expr("INTERVAL 24 HOURS")) | (F.col("_ingested_at") == F.lit(newest).cast("timestamp")))
    lakeplan.refresh_bronze(spark, path, "openaq", early, 48)
    for _ in range(2):
        got = lakeplan.refresh_bronze(spark, path, "openaq", raw, 48)
        want = clean.bronze_openaq(early.union(raw.where(F.col("_ingested_at") > before)))
        assert got.count() == want.count() > clean.bronze_openaq(early).count()
        assert got.exceptAll(want).isEmpty()


def test_record_log_keeps_each_record_once(spark, sf):
    """The same rows arrive again between runs, and the last micro-batch of a
    run is replayed, as after a stop just before it was marked as done."""
    from geohazard.streaming.jobs import read_record_log, start_record_log
    root = tempfile.mkdtemp(prefix="records-")
    raw = batch.read_raw(spark, sf, "usgs")
    odd = raw.limit(3).withColumn("raw_json", F.lit(None).cast("string")).withColumn("source", F.lit(None).cast("string"))
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for wave in (raw.where(F.hash("raw_json") % 2 == 0), raw.unionByName(odd), raw):
        wave.repartition(2).write.mode("append").parquet(root + "/raw")
        start_record_log(spark, {"usgs": root + "/raw"}, root + "/log", root + "/checkpoints")
        done = f"{root}/checkpoints/record-log-usgs/commits"
        last = max((n for n in os.listdir(done) if n.isdigit()), key=int)
        os.remove(f"{done}/{last}")
        os.remove(f"{done}/.{last}.crc")
    start_record_log(spark, {"usgs": root + "/raw"}, root + "/log", root + "/checkpoints")
    log = read_record_log(spark, root + "/log", ["usgs"])
    assert log.where("raw_json is null").count() == 1
    log = log.where("raw_json is not null")
    assert log.count() == log.select("source", "raw_json").distinct().count() == raw.select("source", "raw_json").distinct().count()
    assert log.join(raw, ["source", "raw_json", "_ingested_at"], "left_anti").isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider


def _days(start, n):
    return [start + dt.timedelta(days=d) for d in n]


try:
    from hypothesis import given, settings, strategies as st

    @settings(max_examples=6, deadline=None)
    @given(cuts=st.lists(st.integers(min_value=1, max_value=90), min_size=1, max_size=3, unique=True),
           order=st.permutations([0, 1, 2, 3]))
    def test_upserts_in_any_order_equal_full_rebuild(spark, data_dir, cuts, order):
        raw = batch.read_raw(spark, f"{data_dir}/odd", "usgs").unionByName(
            batch.read_raw(spark, f"{data_dir}/sf0.01", "usgs"))
        spec = clean.FEEDS["usgs"]
        bounds = [None] + sorted(_days(dt.datetime(2026, 10, 1, tzinfo=UTC), cuts)) + [None]
        parts = []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("_ingested_at") >= F.lit(lo))
            if hi is not None:
                cond = cond & (F.col("_ingested_at") < F.lit(hi))
            parts.append(clean.bronze("usgs", raw.where(cond)))
        table = None
        for i in [o for o in order if o < len(parts)]:
            table = parts[i] if table is None else clean.keyed_upsert(table, parts[i], spec.keys, spec.order)
        assert _sorted(table) == _sorted(clean.bronze("usgs", raw))
except ImportError:
    pass


def test_landing_streams_restart_without_repeats_or_loss(spark, sf):
    from geohazard.streaming.jobs import start_landing_streams
    root = tempfile.mkdtemp(prefix="landing-stream-")
    raw = batch.read_raw(spark, sf, "gdacs")
    cut = F.lit(dt.datetime(2026, 12, 1, tzinfo=UTC))
    folders = {"gdacs": root + "/raw/gdacs"}
    raw.where(F.col("_ingested_at") < cut).repartition(2).write.parquet(folders["gdacs"] + "/part=1")
    start_landing_streams(spark, folders, root + "/lake", root + "/ckpt")
    start_landing_streams(spark, folders, root + "/lake", root + "/ckpt")      # restart, nothing new
    raw.where(F.col("_ingested_at") >= cut).repartition(2).write.parquet(folders["gdacs"] + "/part=2")
    start_landing_streams(spark, folders, root + "/lake", root + "/ckpt")
    landed = lake.read_table(spark, root + "/lake/landing/gdacs")
    assert landed.groupBy("raw_file_name", "raw_row_number").count().where("count > 1").count() == 0
    from geohazard.schemas import RAW_GDACS
    back = lake.from_landing(landed, "gdacs")
    assert _sorted(back) == _sorted(raw.select(*RAW_GDACS.fieldNames()))


def test_stream_refresh_equals_batch(spark, sf):
    from geohazard.streaming.jobs import start_landing_streams, start_stream_refresh
    root = tempfile.mkdtemp(prefix="stream-refresh-")
    folders = {}
    for s in ("usgs", "gdacs", "worldpop"):
        folders[s] = f"{root}/raw/{s}"
        batch.read_raw(spark, sf, s).repartition(2).write.parquet(folders[s])
    start_landing_streams(spark, folders, root + "/lake", root + "/ckpt")
    start_stream_refresh(spark, root + "/lake", root + "/ckpt", list(folders))
    start_stream_refresh(spark, root + "/lake", root + "/ckpt", list(folders))    # restart: no new rows
    got = lake.read_table(spark, root + "/lake/bronze_usgs")
    assert _sorted(got.select(*clean.bronze_usgs(batch.read_raw(spark, sf, "usgs")).columns)) == \
        _sorted(clean.bronze_usgs(batch.read_raw(spark, sf, "usgs")))
    events = lake.read_table(spark, root + "/lake/hazard_events")
    assert events.count() == got.count() + lake.read_table(spark, root + "/lake/bronze_gdacs").count()


def test_refresh_with_late_batches_equals_rebuild(spark, sf):
    """Newer rows land first, older ones later (a late backfill)."""
    root = tempfile.mkdtemp(prefix="lake-late-")
    raw_root, inc, full = root + "/raw", root + "/inc", root + "/full"
    cut = dt.datetime(2026, 12, 5, tzinfo=UTC)
    folders = {s: f"{raw_root}/source={s}" for s in ("usgs", "openaq", "worldpop")}
    batch.read_pixels(spark, sf).write.parquet(folders["worldpop"])
    for i, newer in enumerate([True, False]):
        for s in ("usgs", "openaq"):
            df = batch.read_raw(spark, sf, s)
            lake.raw_write(df.where((F.col("_ingested_at") >= F.lit(cut)) == F.lit(newer)), raw_root, s)
        lakeplan.land_raw_folder(spark, raw_root, inc, folders, dt.datetime(2026, 12, 31, 20 + i))
        lakeplan.refresh(spark, inc)
    lakeplan.land_raw_folder(spark, raw_root, full, folders)
    lakeplan.rebuild(spark, full)
    for table in ("bronze_usgs", "bronze_openaq", "hazard_events", "event_exposure"):
        a = lake.read_table(spark, f"{inc}/{table}")
        b = lake.read_table(spark, f"{full}/{table}")
        _assert_same_rows(a.drop("extra"), b.drop("extra"), table)


BATCHES = [(None, "2026-12-10"), ("2026-12-10", None)]
FEEDS = ("usgs", "gdacs", "firms", "openaq", "eonet")


def _write_batch(spark, sf, raw_root, lo, hi):
    for s in FEEDS:
        df = batch.read_raw(spark, sf, s)
        df = df if lo is None else df.where(F.col("_ingested_at") >= F.lit(lo).cast("timestamp"))
        lake.raw_write(df if hi is None else df.where(F.col("_ingested_at") < F.lit(hi).cast("timestamp")), raw_root, s)


def test_stored_lake_equals_the_batch_jobs(spark, sf):
    """Two loads with default arguments, the second stamped with an earlier
    time than the first, are both folded in, and every table holds what the
    batch jobs compute."""
    root = tempfile.mkdtemp(prefix="lake-")
    folders = {s: f"{root}/raw/source={s}" for s in (*FEEDS, "worldpop")}
    batch.read_pixels(spark, sf).write.parquet(folders["worldpop"])
    for (lo, hi), loaded in zip(BATCHES, (None, dt.datetime(2020, 1, 1))):
        _write_batch(spark, sf, root + "/raw", lo, hi)
        lakeplan.land_raw_folder(spark, root + "/raw", root + "/lake", folders, loaded)
        lakeplan.refresh(spark, root + "/lake", dt.datetime(2027, 1, 1))
    events = batch.build_hazard_events(spark, sf)
    want = {f"bronze_{s}": clean.bronze(s, batch.read_raw(spark, sf, s)) for s in FEEDS} | {
        "population_cells": batch.build_population_cells(spark, sf), "hazard_events": events,
        "event_exposure": batch.event_exposure_job(spark, sf), "daily_summary": batch.daily_summary_job(spark, sf),
        "active_alerts": batch.active_alerts_job(spark, sf)}
    for table, df in want.items():
        stored = lake.read_table(spark, f"{root}/lake/{table}", df.schema)
        columns = [c for c in df.columns if c != "extra"]
        _assert_same_rows(stored.select(*columns), df.select(*columns), table)


def test_streams_and_backfills_share_a_landing_table(spark, sf):
    from geohazard.streaming.jobs import start_landing_streams
    root = tempfile.mkdtemp(prefix="landing-")
    folder = f"{root}/raw/source=usgs"
    for step, (lo, hi) in enumerate([(None, "2026-11-01"), ("2026-11-01", "2026-12-01"), ("2026-12-01", None)]):
        raw = batch.read_raw(spark, sf, "usgs")
        raw = raw if lo is None else raw.where(F.col("_ingested_at") >= F.lit(lo).cast("timestamp"))
        lake.raw_write(raw if hi is None else raw.where(F.col("_ingested_at") < F.lit(hi).cast("timestamp")), root + "/raw", "usgs")
        if step == 1:
            lakeplan.land_raw_folder(spark, root + "/raw", root + "/lake", {"usgs": folder})
        else:
            start_landing_streams(spark, {"usgs": folder}, root + "/lake", root + "/checkpoints")
    landed = lake.read_table(spark, root + "/lake/landing/usgs")
    assert _sorted(lake.from_landing(landed, "usgs")) == _sorted(batch.read_raw(spark, sf, "usgs"))


def test_clock_does_not_follow_the_machine(spark, monkeypatch):
    import time
    from geohazard.session import as_of_lit
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert spark.range(1).select(as_of_lit().cast("string")).first()[0] == "2027-01-01 00:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_disks_expand_in_several_tasks(spark, data_dir):
    from geohazard.operators import exposure, grid
    severe = exposure.severe_events(batch.build_hazard_events(spark, f"{data_dir}/sf0.01"))
    centers = severe.select(grid.hex_cell(F.col("h3_index_res7")).alias("center"),
                            grid.ring_count(F.col("affected_radius_km")).alias("k")).where("k >= 0").distinct()
    tasks = grid.expand_disk_cells(centers).groupBy(F.spark_partition_id()).count().count()
    assert tasks > 1
