"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geohazard.session import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name of its own for one run, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again, which
    cuts its lineage: later steps don't compute it twice, and a lost executor
    costs no more than the tasks it was running."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
