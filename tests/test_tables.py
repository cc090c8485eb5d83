"""Stored tables: whole versions, interrupted and simultaneous writers, and
merges that leave other dates alone."""

import datetime as dt
import json
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from geohazard.plans import batch
from geohazard.sources import lake

ROWS = "day date, id int, at int, value string"


@pytest.fixture
def path():
    return tempfile.mkdtemp(prefix="tables-") + "/table"


def day(n):
    return None if n is None else dt.date(2026, 10, n)


def rows(spark, *values):
    return spark.createDataFrame([(day(d), *rest) for d, *rest in values], ROWS)


def merge(spark, path, delta):
    lake.merge_table(spark, path, delta if callable(delta) else lambda _: delta, ["id"], ["at"], "day")


def content(spark, path):
    return {r.id: (r.day and r.day.day, r.at, r.value) for r in lake.read_table(spark, path).collect()}


def test_a_merge_adds_columns(spark, path):
    merge(spark, path, rows(spark, (1, 1, 1, "a"), (2, 2, 1, "b")))
    merge(spark, path, rows(spark, (2, 3, 1, "c")).withColumn("extra", F.lit("x")))
    assert {r.id: r.extra for r in lake.read_table(spark, path).collect()} == {1: None, 2: None, 3: "x"}


def test_an_export_is_replaced_only_when_the_new_one_is_complete(spark, path):
    assert lake.publish(rows(spark, (1, 1, 1, "a")), path) == 1
    failing = rows(spark, (1, 1, 1, "b")).withColumn("value", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        lake.publish(failing, path)
    assert spark.read.parquet(path).first().value == "a"
    assert lake.publish(rows(spark, (1, 1, 1, "b"), (1, 2, 1, "c")), path) == 2
    assert spark.read.parquet(path).count() == 2


def test_damaged_files_give_no_row(spark, sf):
    folder = tempfile.mkdtemp(prefix="damaged-") + "/raw"
    raw = batch.read_raw(spark, sf, "usgs")
    raw.repartition(3).write.option("parquet.block.size", 64 << 10).parquet(folder)
    first, *others = [f.removeprefix("file:") for f in lake.list_files(spark, folder)]
    with open(first, "rb") as file:
        content = file.read()
    at = len(content) * 2 // 3
    # deliberately damaged copies made up for this test
    for name, data in {"cut": content[:at], "text": b"no parquet", "middle": content[:at] + b"\xff" * 300 + content[at + 300:]}.items():
        with open(f"{folder}/part-{name}.parquet", "wb") as file:
            file.write(data)
    loaded = lake.landing_load(spark, folder, "usgs", tolerant=True)
    assert loaded.count() == raw.count()
    assert {r[0].rpartition("/")[2] for r in lake.skipped_files(spark, folder).collect()} == {"part-cut.parquet", "part-text.parquet", "part-middle.parquet"}
