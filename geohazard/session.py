"""Session settings, clock and storage locations shared by every job."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reference clock of the marts: every job takes ``as_of`` instead of reading
# the wall clock, so reruns are reproducible.
DEFAULT_AS_OF = _dt.datetime(2027, 1, 1, 0, 0, 0)

WORK_DIR_CONF = "spark.geohazard.workDir"


def use_utc(spark: SparkSession) -> None:
    """Session settings every job relies on.

    * UTC session time zone: all feed times are UTC instants and bronze
      onward holds UTC wall clock.
    * No union output partitioning: with it, a union of two inputs that are
      each hash-partitioned by a key is treated as partitioned by that key,
      and a keyed merge (old version UNION new version, then latest per key)
      can keep both versions of a key.
    * Folders are listed by Spark's driver: tables have one folder per date,
      and a job that lists a few hundred of them takes longer than that."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "2000")
    guard_union_partitioning(spark)


def guard_union_partitioning(spark: SparkSession) -> None:
    """Keyed merges union an old and a new version of each key and keep the
    latest; the union must be re-partitioned by the key before that.  With
    union output partitioning on, a union of two inputs that are each
    hash-partitioned by the key is taken as already partitioned and both
    versions of a key can survive, so it is switched off."""
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def as_of_lit(as_of: _dt.datetime | None = None):
    """``as_of`` as a TIMESTAMP_NTZ literal (UTC wall clock).  It is built from
    text, so the time zone of the driver's machine plays no part."""
    return F.lit((as_of or DEFAULT_AS_OF).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_of_instant(as_of: _dt.datetime | None = None):
    """``as_of`` as a TIMESTAMP literal for comparisons with raw UTC instants."""
    value = (as_of or DEFAULT_AS_OF).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value + "Z"), "yyyy-MM-dd HH:mm:ss.SSSSSSX")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must be present.  In local mode (tests, a
    laptop) an unset value is replaced by a fresh scratch folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs")
        root = tempfile.mkdtemp(prefix="geohazard-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of one job, under the configured work root
    (``spark.geohazard.workDir``) or the checkpoint folder."""
    root = spark.conf.get(WORK_DIR_CONF, None) or checkpoint_root(spark)
    path = f"{root.rstrip('/')}/geohazard/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
