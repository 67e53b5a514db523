"""Run a named job over a tables folder and store its result.

    python -m pricewatch JOB TABLES_DIR OUT_PATH [--format parquet|csv] [--master local[8]]
    python -m pricewatch feed_stream LANDING_DIR STATE_DIR [--last-day-complete]
    python -m pricewatch collect_stream LANDING_DIR STATE_DIR --tables TABLES_DIR
    python -m pricewatch --list

The result is written to ``OUT_PATH`` (overwritten). Jobs are the public
``(spark, tables_dir)`` functions of :mod:`pricewatch.plans`. The two stream
commands process every file landed since their last run and stop; for
``collect_stream``, ``--processing-time "10 minutes"`` keeps it running. ``feed_stream``
logs rank changes up to the day before the latest, or up to that one with
``--last-day-complete``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pricewatch.plans import alerting, collection, feed, run_report, scheduled, stored
from pricewatch.session import get_session
from pricewatch.sources.workdir import remove_work_dirs

MODULES = (feed, stored, collection, alerting, run_report, scheduled)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and all(
                inspect.signature(fn).parameters[p].default is not inspect.Parameter.empty for p in params[2:]
            ):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pricewatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--tables", default=None, help="tables folder (collect_stream)")
    parser.add_argument("--processing-time", default=None)
    parser.add_argument("--last-day-complete", action="store_true", help="no more files of the latest day (feed_stream)")
    args = parser.parse_args(argv)
    if args.job in ("feed_stream", "collect_stream") and args.tables_dir and args.out_path:
        return run_stream(args)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.tables_dir and args.out_path) or args.job not in registry:
        parser.print_help()
        return 2
    spark = get_session(f"pricewatch-{args.job}", master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = registry[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).option("escape", '"').csv(args.out_path)
    else:
        writer.parquet(args.out_path)
    remove_work_dirs(spark)
    return 0


def run_stream(args) -> int:
    """Run one of the stream jobs: positional arguments are the landing and state folders."""
    from pricewatch.sources import read_catalog, read_table
    from pricewatch.streaming import collect, feed as feed_stream

    spark = get_session(f"pricewatch-{args.job}", master=args.master, shuffle_partitions=args.shuffle_partitions)
    landing, state_dir = args.tables_dir, args.out_path
    if args.job == "feed_stream":
        feed_stream.run_feed_stream(spark, landing, state_dir, last_day_complete=args.last_day_complete)
        return 0
    if not args.tables:
        print("collect_stream needs --tables TABLES_DIR (catalog and listing URLs)", file=sys.stderr)
        return 2
    catalog = read_catalog(spark, f"{args.tables.rstrip('/')}/catalog.parquet")
    urls = read_table(spark, args.tables, "listing_urls")
    collect.run_collect_stream(spark, landing, state_dir, catalog, urls, processing_time=args.processing_time)
    return 0


if __name__ == "__main__":
    sys.exit(main())
