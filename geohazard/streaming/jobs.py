"""Streaming jobs.

* ``start_landing_streams`` - one stream per raw feed folder into its
  landing table.  Files that are in the table already are left out, so each
  row lands exactly once across restarts, replays and batch backfills.
* ``start_payload_ingest`` - fetched bodies arriving as files, normalised per
  feed and appended to per-feed raw folders (file sinks, exactly once);
  fire-feed error bodies go to a quarantine stream.
* ``start_stream_refresh`` - new landing rows, load by load; every
  micro-batch is folded into bronze and hazard events with keyed,
  version-aware upserts (a replayed batch changes nothing), and gold follows
  for the dates that changed.
* ``start_record_log`` - each record of feeds that are polled with overlaps,
  kept once.
"""

from __future__ import annotations

import functools
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import RAW_FEEDS
from ..sources import feeds, lake, tables
from ..session import use_utc

PAYLOAD_FEEDS = ("usgs", "gdacs", "eonet", "firms", "openaq", "openmeteo")


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def start_landing_streams(spark: SparkSession, folders: dict, lake_root: str, checkpoint_root: str,
                          available_now: bool = True, wait: bool = True) -> list[StreamingQuery]:
    """One stream per source folder (``{source: raw folder}``) appending to
    ``<lake_root>/landing/<source>``; ``_loaded_at`` is the micro-batch time."""
    use_utc(spark)
    queries = []
    for source, folder in folders.items():
        _, schema = RAW_FEEDS[source]
        stream = spark.readStream.schema(schema).parquet(folder)
        rows = lake.landing_rows(stream, source, F.current_timestamp())
        path = f"{lake_root.rstrip('/')}/landing/{source}"
        writer = (rows.writeStream.foreachBatch(lambda batch, _, path=path: lake.land(batch, path))
                      .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/landing-{source}")
                      .queryName(f"landing_{source}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    for q in queries:
        _run(q, wait)
    return queries


def start_payload_ingest(spark: SparkSession, payload_folder: str, payload_schema, raw_root: str,
                         checkpoint_root: str, available_now: bool = True,
                         wait: bool = True) -> list[StreamingQuery]:
    """Normalise payloads arriving as files into the per-feed raw folders
    ``<raw_root>/source=<feed>/date=<ingestion date>/``."""
    use_utc(spark)
    payloads = spark.readStream.schema(payload_schema).parquet(payload_folder)
    queries = []
    for feed in PAYLOAD_FEEDS:
        rows = feeds.normalise(payloads, feed)
        writer = (rows.writeStream.format("parquet").partitionBy("date")
                      .option("path", f"{raw_root.rstrip('/')}/source={feed}")
                      .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/payloads-{feed}")
                      .queryName(f"payload_ingest_{feed}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    rejects = (feeds.payload_screen(payloads).where(F.col("rejected"))
                    .select("payload_id", "_ingested_at", "body"))
    qw = (rejects.writeStream.format("parquet")
                 .option("path", f"{raw_root.rstrip('/')}/quarantine/firms")
                 .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/payloads-quarantine")
                 .queryName("payload_quarantine"))
    qw = qw.trigger(availableNow=True) if available_now else qw.trigger(processingTime="1 minute")
    queries.append(qw.start())
    for q in queries:
        _run(q, wait)
    return queries


def start_stream_refresh(spark: SparkSession, lake_root: str, checkpoint_root: str, sources,
                         as_of=None, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Fold new landing rows into the lake, one micro-batch of loads at a time.
    Each source must have a landing table.  A replayed micro-batch changes
    nothing."""
    from ..plans.lake import fold_landing
    use_utc(spark)
    landing_of = {s: f"{lake_root.rstrip('/')}/landing/{s}" for s in sources}
    # one row per load: the version file that made its rows visible
    streams = [spark.readStream.option("wholetext", True).text(f"{path}/versions").select(F.lit(s).alias("source"), "value")
               for s, path in landing_of.items()]
    landing = streams[0]
    for s in streams[1:]:
        landing = landing.unionByName(s)

    def fold(batch: DataFrame, batch_id: int) -> None:
        loads: dict[str, list] = {}
        for r in batch.collect():
            loads.setdefault(r.source, []).append(tables.Version.parse(r.value))
        rows = {}
        for source, versions in loads.items():
            new = [f for v in versions for f, load in v.folders.items() if load == v.number]
            rows[source] = tables.read_version(spark, landing_of[source], versions[0], new)
        fold_landing(spark, lake_root, rows, as_of)

    writer = (landing.writeStream.foreachBatch(fold)
                     .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/stream-refresh")
                     .queryName("stream_refresh"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return _run(writer.start(), wait)


def stream_dedup(stream: DataFrame, keys, delay: str = "10 minutes", time_col: str = "_ingested_at") -> DataFrame:
    """Drop repeats caused by overlapping polls (a 6-minute window fetched
    every 5 minutes, 2 hours fetched hourly) within ``delay`` of each other.

    The first row of a key is kept, so key on the id *and* its version or
    content (e.g. ``event_id, updated_at`` or ``raw_json``).  Rows behind the
    watermark may be dropped as late, so backfills bypass this step and go
    straight to the keyed upsert.  ``time_col`` must be a TIMESTAMP."""
    return stream.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(list(keys))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SETTINGS = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB,
                  "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Settings for queries that start within the block; others keep theirs."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_record_log(spark: SparkSession, folders: dict, log_root: str, checkpoint_root: str,
                     available_now: bool = True, wait: bool = True) -> list[StreamingQuery]:
    """Keep each record of the feeds' raw files once, in ``<log_root>/<feed>``:
    source, raw_json and the _ingested_at of one of its copies.  Read it with
    :func:`read_record_log`.

    Unlike :func:`stream_dedup` this forgets nothing, however late records
    arrive and however far apart their copies are.  What was seen is keyed
    state, a digest of 32 bytes for each record, kept on the executors' disks
    and saved with the checkpoint.  A micro-batch looks up its own records
    alone, so its cost doesn't follow the log's size.  The state has as many
    parts as ``spark.sql.shuffle.partitions`` says at the first start.

    The log and its checkpoint belong together: with a new checkpoint, records
    that an old log holds would be added again."""
    use_utc(spark)
    queries = []
    with _settings(spark, STATE_SETTINGS):
        for feed, folder in folders.items():
            rows = spark.readStream.schema(RAW_FEEDS[feed][1]).parquet(folder)
            records = rows.select(F.coalesce("source", F.lit(feed)).alias("source"), "raw_json", "_ingested_at")
            # JSON keeps a null apart from any text
            digest = F.unhex(F.sha2(F.to_json(F.struct("source", "raw_json")), 256))
            fresh = records.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")
            writer = (fresh.writeStream.format("parquet").option("path", f"{log_root.rstrip('/')}/{feed}")
                      .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/record-log-{feed}"))
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
            queries.append(writer.start())
    return [_run(q, wait) for q in queries]


def read_record_log(spark: SparkSession, log_root: str, feeds) -> DataFrame:
    """The records of some feeds' logs.  Each log is read by itself, since
    Spark heeds a stream's list of finished files only for a single folder."""
    logs = [spark.read.parquet(f"{log_root.rstrip('/')}/{feed}") for feed in feeds]
    return functools.reduce(DataFrame.unionByName, logs)


def read_raw_feed(spark: SparkSession, raw_root: str, feed: str) -> DataFrame:
    """Rows a payload stream wrote for one feed (committed files only)."""
    path = f"{raw_root.rstrip('/')}/source={feed}"
    if not lake.path_exists(spark, path):
        return None
    return spark.read.parquet(path)
