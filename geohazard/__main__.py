"""Command line for scheduled runs (``spark-submit -m geohazard`` or
``python -m geohazard``).

    ingest  <tables_dir> <raw_root>          fetched bodies -> raw feed folders
    land    <raw_root> <lake_root>           raw folders -> landing tables (backfill)
    compact <raw_root> <lake_root>           merge small raw files that are landed
    refresh <lake_root>                      incremental lake run
    rebuild <lake_root>                      full lake rebuild
    publish <lake_root> <export_root>        export exposure and daily summary
    job     <name> <tables_dir> <out_dir>    one batch job over a tables folder, written as Parquet to a new folder
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from .plans import batch, ingest, lake as lakeplan
from .session import use_utc
from .sources import lake

FEED_FOLDERS = ("usgs", "gdacs", "firms", "openaq", "eonet", "openmeteo", "worldpop")


def _as_of(text: str | None) -> dt.datetime:
    return dt.datetime.fromisoformat(text) if text else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="geohazard")
    parser.add_argument("--as-of", help="reference time (UTC, ISO-8601); default now")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("tables_dir")
    p.add_argument("raw_root")
    for name in ("land", "compact"):
        p = sub.add_parser(name)
        p.add_argument("raw_root")
        p.add_argument("lake_root")
    sub.add_parser("refresh").add_argument("lake_root")
    sub.add_parser("rebuild").add_argument("lake_root")
    p = sub.add_parser("publish")
    p.add_argument("lake_root")
    p.add_argument("export_root")
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("tables_dir")
    p.add_argument("out_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"geohazard-{args.command}").getOrCreate()
    use_utc(spark)
    as_of = _as_of(args.as_of)
    if args.command == "ingest":
        payloads = ingest.read_payloads(spark, args.tables_dir)
        for feed in ("usgs", "gdacs", "eonet", "firms", "openaq", "openmeteo"):
            ingest.ingest_feed(spark, payloads, feed, args.raw_root)
    elif args.command == "land":
        folders = {s: f"{args.raw_root.rstrip('/')}/raw/source={s}" for s in FEED_FOLDERS}
        lakeplan.land_raw_folder(spark, args.raw_root, args.lake_root, folders, as_of)
    elif args.command == "compact":
        for s in FEED_FOLDERS:
            lake.compact_raw(spark, f"{args.raw_root.rstrip('/')}/raw/source={s}", f"{args.lake_root.rstrip('/')}/landing/{s}")
    elif args.command == "refresh":
        lakeplan.refresh(spark, args.lake_root, as_of).show(truncate=False)
    elif args.command == "rebuild":
        lakeplan.rebuild(spark, args.lake_root, as_of).show(truncate=False)
    elif args.command == "publish":
        for table in ("event_exposure", "daily_summary"):
            df = lake.read_table(spark, f"{args.lake_root.rstrip('/')}/{table}")
            if df is not None:
                print(table, lake.publish(df, f"{args.export_root.rstrip('/')}/{table}"))
    elif args.command == "job":
        job = getattr(batch, f"{args.name}_job", None) or getattr(ingest, f"{args.name}_job", None)
        if job is None:
            raise SystemExit(f"unknown job {args.name}")
        job(spark, args.tables_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
