"""Lake storage: raw feed folders, landing tables, keyed tables and exports.

Layout under a lake root::

    raw/source=<feed>/date=<ingestion date>/part-*.parquet   raw feed logs
    landing/<feed>/                                          one landing table per feed
    bronze_<feed>/, hazard_events/, event_exposure/, ...      keyed and gold tables
    audit/pipeline_runs/, audit/dq_results/                  run log and check results

Landing, keyed and gold tables are versioned (see :mod:`.tables`): a load or a
merge counts as a whole or not at all.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..schemas import RAW_FEEDS
from ..operators.clean import null_safe_match, schema_append
from ..session import as_of_instant
from ..storage import stored
from . import compaction, tables


# --------------------------------------------------------------------------
# file-system helpers (Hadoop FileSystem, so any cluster store works)
# --------------------------------------------------------------------------

def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = tables.file_system(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under a folder, recursively (names starting with _ or . skipped)."""
    fs, p = tables.file_system(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            out.append(st.getPath().toString())
    return sorted(out)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Current rows of a table, versioned or plain Parquet; None when nothing
    is stored."""
    df = tables.read(spark, path)
    if df is None:
        if not list_files(spark, path):
            return None
        df = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def replace_table(df: DataFrame, path: str, partition_col: str | None = None, sort_cols=()) -> None:
    """Make ``df`` the whole content of a table."""
    tables.update(df.sparkSession, path, lambda _: (df, None), partition_col, sort_cols)


def merge_table(spark: SparkSession, path: str, delta_of, keys, order, partition_col: str, sort_cols=()) -> None:
    """Upsert rows by key; the newer version by ``order`` wins.

    ``delta_of`` gets the current rows (None at first) and returns those to
    merge.  Only dates in which the delta has rows, or had them before, are
    written again; of the others no more than keys is read."""
    def change(current):
        delta = delta_of(current)
        if current is None:
            return delta, None
        delta = stored(delta, "delta")
        named = delta.select(*[F.col(k).alias(f"_dk_{k}") for k in keys]).distinct()
        held = current.join(named, null_safe_match(current, named, keys, "_dk_"), "left_semi")
        dates = {r[0] for r in held.select(partition_col).union(delta.select(partition_col)).distinct().collect()}
        return (schema_append(of_dates(current, partition_col, dates), delta, keys, order), dates) if dates else None

    tables.update(spark, path, change, partition_col, sort_cols)


def of_dates(df: DataFrame, column: str, dates: set | None) -> DataFrame:
    """Rows of the given dates, of which None means rows without one; all
    rows if ``dates`` is None."""
    if dates is None:
        return df
    there = F.col(column).isin([d for d in dates if d is not None])
    return df.where(there | F.col(column).isNull() if None in dates else there)


def clustered_write(df: DataFrame, path: str, partition_col: str = "event_date",
                    sort_cols=("hazard_type",)) -> DataFrame:
    """Write a table partitioned by ``partition_col`` and clustered by
    ``sort_cols``; returns the table read back."""
    replace_table(df, path, partition_col, sort_cols)
    return read_table(df.sparkSession, path)


def publish(df: DataFrame, path: str) -> int:
    """Export a mart as Snappy Parquet with column names, in place of the
    previous export.  Returns its row count.

    The export is plain Parquet, so any reader sees exactly this table.  It is
    written beside the old one, which stays readable until the new one is
    complete and is then kept as ``<path>.previous-<id>``."""
    spark, path = df.sparkSession, path.rstrip("/")
    mark = uuid.uuid4().hex
    df.write.option("compression", "snappy").parquet(f"{path}.new-{mark}")
    fs, target = tables.file_system(spark, path)
    place = lambda suffix: tables.file_system(spark, f"{path}.{suffix}-{mark}")[1]
    old = fs.exists(target)
    if old and not fs.rename(target, place("previous")):
        raise OSError(f"{path}: the previous export could not be moved aside")
    if not fs.rename(place("new"), target):
        if old:
            fs.rename(place("previous"), target)
        raise OSError(f"{path}: the new export could not be moved into place")
    return spark.read.parquet(path).count()


def full_refresh(df: DataFrame, path: str, partition_col: str | None = None, sort_cols=()) -> None:
    """Rebuild a table from scratch: ``df`` becomes its new current version."""
    replace_table(df, path, partition_col, sort_cols)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").option("compression", "snappy").parquet(path)


# --------------------------------------------------------------------------
# raw feed folders
# --------------------------------------------------------------------------

def with_ingest_date(df: DataFrame) -> DataFrame:
    """Adds ``date`` = UTC date of ``_ingested_at`` as yyyy-MM-dd."""
    return df.withColumn("date", F.date_format(F.col("_ingested_at"), "yyyy-MM-dd"))


def raw_write(df: DataFrame, root: str, source: str) -> None:
    """Append a batch of raw rows under ``source=<s>/date=<ingestion date>/``.
    An empty batch writes no data file."""
    out = df if "date" in df.columns else with_ingest_date(df)
    # the feed folder names the source; each feed writes only its own folder,
    # so feeds can be appended concurrently
    (out.drop("source").hint("rebalance", "date").write.mode("append").option("compression", "snappy")
        .partitionBy("date").parquet(f"{root.rstrip('/')}/source={source}"))


# Catalog names of the typed raw tables.
CATALOG_TABLES = {
    "usgs": "raw.usgs_earthquakes",
    "gdacs": "raw.gdacs_alerts",
    "firms": "raw.firms_fires",
    "openaq": "raw.openaq_readings",
    "eonet": "raw.eonet_events",
}


def raw_append(df: DataFrame, table: str, root: str, source: str) -> None:
    """Append a batch to a feed's raw catalog table (created with its database
    on first use), stored under ``<root>/source=<feed>`` and partitioned by ingestion
    date.  All columns and repeated rows are kept.
    Use it instead of :func:`raw_write` when the raw log should be a named
    table, so each row is written once."""
    if "." in table:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {table.rpartition('.')[0]}")
    out = df if "date" in df.columns else with_ingest_date(df)
    (out.write.mode("append").format("parquet").option("path", f"{root.rstrip('/')}/source={source}")
        .partitionBy("date").saveAsTable(table))


def raw_scan(spark: SparkSession, root: str, source: str, from_date: str | None = None,
             to_date: str | None = None) -> DataFrame:
    """Raw rows of one feed queried in place with its fixed schema.

    The file listing is refreshed first, so files added by hand since the
    last scan are seen; the date-folder range prunes whole partitions.  Files
    that are just being merged count once."""
    table, schema = RAW_FEEDS[source]
    full = StructType(list(schema.fields) + [StructField("date", StringType(), True)])
    spark.catalog.refreshByPath(root)
    df = (spark.read.schema(full).option("basePath", root)
               .parquet(f"{root.rstrip('/')}/source={source}"))
    df = compaction.without_replaced(df, f"{root.rstrip('/')}/source={source}")
    if from_date is not None:
        df = df.where(F.col("date") >= from_date)
    if to_date is not None:
        df = df.where(F.col("date") <= to_date)
    return df.select(*full.fieldNames())


# --------------------------------------------------------------------------
# landing tables
# --------------------------------------------------------------------------

def landing_rows(df: DataFrame, source: str, loaded_at) -> DataFrame:
    """Rows read from raw files (in a batch or a stream) in landing form.  Raw
    folders name the feed in their path, so ``source`` is filled in here."""
    columns = RAW_FEEDS[source][1].fieldNames()
    value = [F.coalesce(F.col(c), F.lit(source)).alias(c) if c == "source" else F.col(c) for c in columns]
    return df.select(
        F.lit(source).alias("source"),
        F.col("_metadata.file_path").alias("raw_file_name"),
        (F.col("_metadata.row_index") + 1).cast("long").alias("raw_row_number"),
        F.to_variant_object(F.struct(*value)).alias("raw_value"),
        loaded_at.alias("_loaded_at"),
    )


def landing_load(spark: SparkSession, folder: str, source: str, as_of: _dt.datetime | None = None,
                 tolerant: bool = False) -> DataFrame:
    """Each row of the raw files in ``folder`` as a semi-structured value with
    its file name, 1-based row number and load time.

    Files are read with the feed's fixed schema.  ``tolerant`` takes the rows
    of intact files only and passes over all others."""
    _, schema = RAW_FEEDS[source]
    reader = spark.read.schema(schema)
    if tolerant:
        reader = reader.option("ignoreCorruptFiles", "true")
    rows = landing_rows(compaction.without_replaced(reader.parquet(folder), folder), source, as_of_instant(as_of))
    if tolerant:
        rows = rows.join(intact_files(spark, folder).where("intact"), "raw_file_name", "left_semi").select(*rows.columns)
    return rows


def intact_files(spark: SparkSession, folder: str) -> DataFrame:
    """raw_file_name and whether all rows of the file can be read.

    A file that is damaged in the middle would otherwise give the rows before
    the damage.  Files are decoded once, one at a time, in parallel tasks."""
    def check(batches):
        for batch in batches:
            good = []
            for content in batch.column(1):
                try:
                    with pq.ParquetFile(pa.BufferReader(content.as_buffer())) as file:
                        good.append(sum(len(b) for b in file.iter_batches()) == file.metadata.num_rows)
                except (pa.ArrowException, OSError):
                    good.append(False)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(good, pa.bool_())], names=["raw_file_name", "intact"])

    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.col("_metadata.file_path").alias("raw_file_name"), "content").mapInArrow(check, "raw_file_name string, intact boolean")


def not_landed(rows: DataFrame, landing: DataFrame | None) -> DataFrame:
    """Landing rows of files that a landing table does not hold yet.  Merged
    files are made of landed ones, so only an empty table needs them."""
    if landing is None:
        return rows
    return (rows.where(~compaction.is_merged("raw_file_name"))
            .join(landing.select("raw_file_name").distinct(), "raw_file_name", "left_anti").select(*rows.columns))


def land(rows: DataFrame, path: str) -> None:
    """Append the rows of new files to a landing table.

    A load and the names of its files are written first and published
    together.  So each file's rows appear once and all at once, whichever
    batch load or stream sees it first: a load that stops half-way leaves
    nothing, and a replayed micro-batch adds nothing."""
    spark = rows.sparkSession
    for _ in range(tables.ATTEMPTS):
        base = tables.latest(spark, path)
        write = tables.new_write()
        not_landed(rows, landed_files(spark, path, base)).write.parquet(f"{path}/{write}/of=rows")
        names = spark.read.schema(rows.schema).parquet(f"{path}/{write}/of=rows").select("raw_file_name").distinct()
        if base and names.isEmpty():
            return
        names.write.parquet(f"{path}/{write}/of=files")
        number = base.number + 1 if base else 1
        folders = (base.folders if base else {}) | {f"{write}/of=rows": number}
        if tables.publish(spark, path, tables.Version(number, rows.schema, folders)):
            return
    raise RuntimeError(f"{path}: other loads were first {tables.ATTEMPTS} times")


def landed_files(spark: SparkSession, path: str, version: tables.Version | None) -> DataFrame | None:
    """Names of the files that a landing table holds, read from the short
    lists that are stored with each load."""
    if version is None:
        return None
    lists = [f"{path}/{f.replace('of=rows', 'of=files')}" for f in version.folders]
    return spark.read.schema("raw_file_name string").parquet(*lists)


def compact_raw(spark: SparkSession, folder: str, landing_path: str, target_bytes: int = compaction.TARGET_BYTES) -> None:
    """Merge the small files of a feed's raw folder that its landing table
    holds; none of their rows is landed again."""
    landed = landed_files(spark, landing_path, tables.latest(spark, landing_path))
    if landed is not None:
        compaction.merge_small_files(spark, folder, landed, target_bytes)


def stored_files(spark: SparkSession, root: str, sources) -> DataFrame:
    """Rows and data files per source and date folder."""
    counts = [raw_scan(spark, root, s).groupBy(F.lit(s).alias("source"), F.col("date").cast("string").alias("date"), F.col("_metadata.file_path").alias("file"))
              .agg(F.count(F.lit(1)).alias("rows")) for s in sources]
    return reduce(DataFrame.unionByName, counts).groupBy("source", "date").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


def landing_backfill(spark: SparkSession, folder: str, source: str, landing: DataFrame | None,
                     as_of: _dt.datetime | None = None) -> DataFrame:
    """New landing rows for the files in ``folder`` that the landing table
    does not hold yet; running it again after appending adds nothing."""
    return not_landed(landing_load(spark, folder, source, as_of), landing)


def skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files in ``folder`` that a tolerant load passes over."""
    return intact_files(spark, folder).where("not intact").select("raw_file_name")


def bronze_population(landing: DataFrame) -> DataFrame:
    """Typed population pixels from their landing table (static reference
    data: no filter and no de-duplication)."""
    return from_landing(landing, "worldpop")


def from_landing(landing: DataFrame, source: str) -> DataFrame:
    """Typed raw rows back from a landing table's semi-structured values."""
    _, schema = RAW_FEEDS[source]
    return landing.select(*[F.variant_get(F.col("raw_value"), f"$.{f.name}", f.dataType.simpleString())
                            .alias(f.name) for f in schema.fields])
