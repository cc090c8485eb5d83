"""The lake pipeline: landing -> bronze -> hazard events -> gold.

``refresh`` folds in only what landed since the last run; ``rebuild``
recomputes every table from all landing rows.  Both end in the same tables.

* Landing tables number their loads, and ``_folded`` keeps the number that
  each feed was folded in up to.  It is written last, so a run that stopped is
  simply run again.
* Bronze tables are merged by key.  Everything after them is a function of the
  bronze rows of one date.  Each table knows the versions of its inputs that it
  was computed from, so a run computes the dates that changed since and leaves
  the files of all others alone.
* People around a place are summed once per centre cell and ring count.

Layout under the lake root: ``landing/<source>``, ``bronze_<feed>``,
``population_cells``, ``hazard_events``, ``people_around``, ``event_exposure``,
``daily_summary``, ``active_alerts``, ``_folded`` and
``audit/pipeline_runs``.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, conform, exposure, grid, marts
from ..session import DEFAULT_AS_OF, as_of_lit, checkpoint_root, use_utc
from ..sources import lake, tables
from ..storage import stored

FEEDS = ("usgs", "gdacs", "firms", "openaq", "eonet")
SOURCES = FEEDS + ("worldpop",)
TABLES = ("bronze_usgs", "bronze_gdacs", "bronze_firms", "bronze_openaq", "bronze_eonet", "population_cells",
          "hazard_events", "event_exposure", "daily_summary", "active_alerts")


def _p(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + list(parts))


def read_landing(spark: SparkSession, root: str, source: str) -> DataFrame | None:
    return lake.read_table(spark, _p(root, "landing", source))


def _new_landing(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Landing rows of loads that no run has folded in yet, per feed, and the
    number of each feed's newest load.  What lands while a run is under way is
    left to the next."""
    folded = tables.read(spark, _p(root, "_folded"))
    done = {r.source: r.load for r in folded.collect()} if folded is not None else {}     # a row per feed
    rows, loads = {}, {}
    for source in SOURCES:
        path = _p(root, "landing", source)
        if (version := tables.latest(spark, path)) is None:
            continue
        loads[source] = version.number
        if new := [f for f, load in version.folders.items() if load > done.get(source, 0)]:
            rows[source] = tables.read_version(spark, path, version, new)
    return rows, loads


def _mark_folded(spark: SparkSession, root: str, loads: dict[str, int]) -> None:
    lake.replace_table(spark.createDataFrame(list(loads.items()), "source string, load long"), _p(root, "_folded"))


def _bronze_path(root, feed):
    return _p(root, f"bronze_{feed}")


def merge_bronze(spark: SparkSession, path: str, feed: str, raw_of) -> None:
    """Upsert raw rows into a feed's bronze table.  ``raw_of`` gets the stored
    table, or None, and returns the rows to fold in."""
    spec = clean.FEEDS[feed]
    lake.merge_table(spark, path, lambda held: clean.bronze(feed, raw_of(held)), spec.keys, spec.order, spec.cluster_col)


def refresh_bronze(spark: SparkSession, path: str, feed: str, raw: DataFrame,
                   lookback_hours: float | None = None) -> DataFrame:
    """Fold the new rows of a feed's raw log into its stored bronze table and
    return the table.

    New are rows ingested after the newest stored one, or up to
    ``lookback_hours`` before it, which catches rows that landed late.  Rows
    read twice change nothing, and older versions never replace newer ones."""
    checkpoint_root(spark)
    merge_bronze(spark, path, feed, lambda held: clean.since_high_water(raw, held, lookback_hours=lookback_hours))
    return lake.read_table(spark, path)


def refresh_events(spark: SparkSession, root: str, raws: dict[str, DataFrame], as_of: _dt.datetime | None = None) -> DataFrame:
    """Fold new rows of the feeds' raw logs into the stored bronze and
    hazard-event tables and return the latter.  Each feed has its own mark."""
    checkpoint_root(spark)
    _parallel({f: (lambda f=f, raw=raw: merge_bronze(spark, _bronze_path(root, f), f, lambda held: clean.since_high_water(raw, held)))
               for f, raw in raws.items()})
    _refresh_hazard_events(spark, root, as_of)
    return lake.read_table(spark, _p(root, "hazard_events"))


def _stamp(as_of: _dt.datetime | None) -> str:
    return (as_of or DEFAULT_AS_OF).strftime("%Y-%m-%d %H:%M:%S.%f")


def _refresh_hazard_events(spark, root, as_of, harmonize=False) -> None:
    """Hazard events of the dates on which bronze rows changed."""
    def compute(dates):
        bronze = {f: lake.read_table(spark, _bronze_path(root, f)) for f in FEEDS}
        return conform.hazard_events({f: lake.of_dates(df, clean.FEEDS[f].cluster_col, dates) for f, df in bronze.items() if df is not None},
                                     as_of, harmonize)

    tables.derive(spark, _p(root, "hazard_events"), {f: _bronze_path(root, f) for f in FEEDS}, compute,
                  "event_date", ("hazard_type",), {"_updated_at": _stamp(as_of)})


def _people_around(spark, root, events: DataFrame) -> DataFrame:
    """People within each disk that severe events use.  Only disks that are not
    stored yet are expanded, or all of them if the population changed."""
    path, cells = _p(root, "people_around"), _p(root, "population_cells")
    population = tables.latest(spark, cells)
    known = tables.latest(spark, path)
    needed = exposure.event_disks(exposure.severe_events(events))

    def change(current):
        people = lambda disks: exposure.people_around(disks, tables.read_version(spark, cells, population))
        if current is None or known is None or known.sources != {"population_cells": population.number}:
            return people(needed), None
        new = needed.join(current, ["center", "k"], "left_anti")
        return None if new.isEmpty() else (people(new), set())

    tables.update(spark, path, change, sources={"population_cells": population.number})
    return lake.read_table(spark, path)


def _refresh_gold(spark, root, as_of) -> None:
    """Active alerts, and the marts of changed dates once population cells
    exist."""
    since = F.to_date(as_of_lit(as_of)) - 7
    path = {t: _p(root, t) for t in TABLES}
    of_dates = lambda table, dates: lake.of_dates(lake.read_table(spark, path[table]), "event_date", dates)

    def exposed(dates):
        events = of_dates("hazard_events", dates)
        return exposure.event_exposure(events, None, as_of, around=_people_around(spark, root, events))

    def exposure_and_summary():
        if lake.read_table(spark, path["population_cells"]) is not None:
            tables.derive(spark, path["event_exposure"], {t: path[t] for t in ("hazard_events", "population_cells")}, exposed,
                          "event_date", ("hazard_type",), {"_updated_at": _stamp(as_of), "_gold_updated_at": _stamp(as_of)})
            tables.derive(spark, path["daily_summary"], {"event_exposure": path["event_exposure"]},
                          lambda dates: marts.daily_summary(of_dates("event_exposure", dates)), "event_date")

    recent = lambda: lake.read_table(spark, path["hazard_events"]).where(F.col("event_date") >= since)
    _parallel({"alerts": lambda: lake.replace_table(marts.active_alerts(recent(), as_of), path["active_alerts"]),
               "exposure": exposure_and_summary})


def publish_changes(spark: SparkSession, mart: DataFrame, root: str) -> DataFrame:
    """Export what changed in the exposure mart since the last call, as Snappy
    Parquet in a new folder ``<root>/changes-<n>-<id>``, and return it.

    The state last exported is kept in ``<root>/exported``.  It moves on after
    the changes are written, so a call that stops is repeated by the next."""
    checkpoint_root(spark)
    state = _p(root, "exported")
    current = stored(marts.exported_state(mart), "exported")
    version = tables.latest(spark, state)
    last = current.limit(0) if version is None else tables.read_version(spark, state, version)
    folder = _p(root, f"changes-{version.number + 1 if version else 1:06d}-{uuid.uuid4().hex[:8]}")
    marts.changed_exposure(last, current).write.option("compression", "snappy").parquet(folder)
    lake.replace_table(current, state)
    return spark.read.parquet(folder)


def _rebuild_population(spark, root) -> None:
    landing = read_landing(spark, root, "worldpop")
    if landing is None:
        return
    pixels = lake.from_landing(landing, "worldpop")
    lake.replace_table(grid.population_cells(pixels), _p(root, "population_cells"))


def _log_run(spark, root, job, status, started, message=None) -> None:
    row = [(int(time.time() * 1000), job, status, _dt.datetime.fromtimestamp(started, _dt.timezone.utc),
            float(time.time() - started), message)]
    df = spark.createDataFrame(row, "run_id long, job_name string, status string, run_time timestamp, "
                                    "duration_s double, message string")
    lake.append_table(df, _p(root, "audit", "pipeline_runs"))


def _parallel(tasks: dict) -> dict:
    """Run independent Spark jobs from a few driver threads; the scheduler
    interleaves their stages, which keeps executors busy when each job is
    small.  Returns each task's result by name."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(6, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def fold_landing(spark: SparkSession, root: str, landing_by_source: dict, as_of=None,
                 harmonize: bool = False, from_scratch: bool = False) -> None:
    """Fold given landing rows (per source) into bronze, hazard events and
    gold.  Rows that were folded in before change nothing."""
    checkpoint_root(spark)

    def bronze(feed):
        rows = lake.from_landing(landing_by_source[feed], feed)
        if from_scratch:
            lake.replace_table(clean.bronze(feed, rows), _bronze_path(root, feed), clean.FEEDS[feed].cluster_col)
        else:
            merge_bronze(spark, _bronze_path(root, feed), feed, lambda held: rows)

    jobs = {feed: (lambda f=feed: bronze(f)) for feed in FEEDS if landing_by_source.get(feed) is not None}
    if landing_by_source.get("worldpop") is not None:
        jobs["worldpop"] = lambda: _rebuild_population(spark, root)
    _parallel(jobs)
    if any(tables.latest(spark, _bronze_path(root, f)) for f in FEEDS):
        _refresh_hazard_events(spark, root, as_of, harmonize)
        _refresh_gold(spark, root, as_of)


def _run(spark: SparkSession, root: str, job: str, work) -> DataFrame:
    """Run a lake job and note how it went."""
    use_utc(spark)
    started = time.time()
    try:
        work()
        _log_run(spark, root, job, "SUCCESS", started)
    except Exception as exc:
        _log_run(spark, root, job, "ERROR", started, repr(exc))
        raise
    return table_counts(spark, root)


def refresh(spark: SparkSession, root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Incremental run over what landed since the last one, whatever its load
    time."""
    def work():
        rows, loads = _new_landing(spark, root)
        fold_landing(spark, root, rows, as_of)
        if rows:
            _mark_folded(spark, root, loads)

    return _run(spark, root, "lake_refresh", work)


def rebuild(spark: SparkSession, root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Rebuild every table from all landing rows, whether or not they were
    folded in before."""
    def work():
        _, loads = _new_landing(spark, root)
        landings = {s: read_landing(spark, root, s) for s in loads}
        fold_landing(spark, root, landings, as_of, from_scratch=True)
        if loads:
            _mark_folded(spark, root, loads)

    return _run(spark, root, "lake_rebuild", work)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every lake table (0 for a table not built yet), as a
    DataFrame evaluated when it is read."""
    parts = []
    for name in TABLES:
        df = lake.read_table(spark, _p(root, name))
        if df is None:
            parts.append(spark.createDataFrame([(name, 0)], "table_name string, row_count long"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                           .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_raw_folder(spark: SparkSession, raw_root: str, root: str, sources, as_of=None) -> None:
    """Backfill every source's raw files into its landing table (files already
    landed are skipped)."""
    def land(source, folder):
        if not lake.path_exists(spark, folder):
            return
        landing_path = _p(root, "landing", source)
        lake.land(lake.landing_load(spark, folder, source, as_of), landing_path)

    _parallel({s: (lambda s=s, f=f: land(s, f)) for s, f in sources.items()})
