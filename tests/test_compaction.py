"""Merging small raw files, also when it stops half-way."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from geohazard.plans import batch
from geohazard.sources import lake


@pytest.fixture
def feed(spark, sf):
    """A raw folder with several files a day, all landed but one."""
    root = tempfile.mkdtemp(prefix="small files-")
    raw = batch.read_raw(spark, sf, "usgs").where("day(_ingested_at) <= 4")
    for poll in range(4):
        lake.raw_write(raw.where(F.pmod(F.hash("raw_json"), F.lit(4)) == poll), root, "usgs")
    folder, landing = f"{root}/source=usgs", f"{root}/landing"
    lake.land(lake.landing_load(spark, folder, "usgs"), landing)
    return root, folder, landing


def _rows(spark, root):
    return sorted(map(str, lake.raw_scan(spark, root, "usgs").collect()))


def _files(spark, root):
    return {r.date: (r.rows, r.files) for r in lake.stored_files(spark, root, ["usgs"]).collect()}


def _land(spark, folder, landing):
    lake.land(lake.landing_load(spark, folder, "usgs"), landing)
    return lake.read_table(spark, landing).count()


def test_merged_files_hold_the_same_rows_and_are_not_landed_again(spark, feed):
    root, folder, landing = feed
    rows, before = _rows(spark, root), _files(spark, root)
    types = spark.read.parquet(folder).dtypes
    assert max(n for _, n in before.values()) == 4
    lake.compact_raw(spark, folder, landing)
    assert _rows(spark, root) == rows and spark.read.parquet(folder).dtypes == types
    assert _files(spark, root) == {d: (n, 1) for d, (n, _) in before.items()}
    assert _land(spark, folder, landing) == len(rows)
    names = sorted(f for _, _, files in os.walk(folder) for f in files)
    lake.compact_raw(spark, folder, landing)        # changes nothing
    assert sorted(f for _, _, files in os.walk(folder) for f in files) == names
    # files that arrive later are still loaded, and merged only after that
    late = lake.raw_scan(spark, root, "usgs").limit(5).drop("date")
    lake.raw_write(late, root, "usgs")
    lake.compact_raw(spark, folder, landing)
    assert max(n for _, n in _files(spark, root).values()) == 2
    assert _land(spark, folder, landing) == len(rows) + 5
    lake.compact_raw(spark, folder, landing)
    assert {n for _, n in _files(spark, root).values()} == {1} and len(_rows(spark, root)) == len(rows) + 5
    # an empty landing table gets every row once
    assert _land(spark, folder, root + "/landing-2") == len(rows) + 5


def test_large_folders_get_several_files(spark, feed):
    root, folder, landing = feed
    rows, before = _rows(spark, root), _files(spark, root)
    size = max(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))
    lake.compact_raw(spark, folder, landing, target_bytes=int(size * 2.2))
    after = _files(spark, root)
    assert _rows(spark, root) == rows and {n for _, n in after.values()} == {1, 2} and after.keys() == before.keys()
