"""Command line: load raw tables from their source files and run the modelling refresh.

    python -m martlet ingest <table> <path-or-pattern>
    python -m martlet refresh <landed-folder>
    python -m martlet full-refresh <table>=<path-or-pattern> ...

Each takes ``--warehouse DIR`` and ``--database NAME``, prints one line per
written table with its row count and, after a refresh, the best and worst
selling product names. ``full-refresh`` needs a source for every raw table.
Spark settings come from the usual ``spark-submit``/``spark-defaults.conf``
mechanisms.
"""

from __future__ import annotations

import argparse

from martlet.plans.ingest import LOADERS, ingest_activities
from martlet.plans.refresh import RefreshResult, daily_modelling_refresh, full_warehouse_refresh
from martlet.session import build_session
from martlet.sources.warehouse import Warehouse


# The activity log has no part in the modelling, so a full refresh doesn't load it.
INGESTS = LOADERS | {"activities": ingest_activities}


def _source(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in LOADERS or not path:
        raise argparse.ArgumentTypeError(f"expected <table>=<path> with a table of {', '.join(LOADERS)}: {text}")
    return table, path


def _report(result: RefreshResult) -> None:
    for row in result.tables.collect():
        print(f"{row['table_name']}\t{row['row_count']}")
    if result.best_product is not None:
        print(f"most popular product\t{result.best_product['name']}\t{result.best_product['total_sales']}")
        print(f"least popular product\t{result.worst_product['name']}\t{result.worst_product['total_sales']}")


def main(argv: list[str] | None = None) -> None:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--warehouse", help="root folder of the warehouse tables")
    shared.add_argument("--database", help="catalog database for the tables")
    shared.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser = argparse.ArgumentParser(prog="python -m martlet")
    commands = parser.add_subparsers(dest="command", required=True)
    ingest = commands.add_parser("ingest", parents=[shared], help="load one raw table from its source files")
    ingest.add_argument("table", choices=INGESTS)
    ingest.add_argument("path", help="file, folder or pattern of the table's source files")
    refresh = commands.add_parser("refresh", parents=[shared], help="rebuild the fact and the seven marts")
    refresh.add_argument("folder", help="folder holding one Parquet export per raw table")
    full = commands.add_parser("full-refresh", parents=[shared], help="load every raw table, then rebuild the marts")
    full.add_argument("sources", nargs="+", type=_source, metavar="table=path")
    args = parser.parse_args(argv)
    if args.command == "full-refresh" and (missing := LOADERS.keys() - dict(args.sources)):
        parser.error(f"no source for {', '.join(sorted(missing))}")

    spark = build_session(args.master)
    warehouse = Warehouse(spark, args.warehouse, args.database)
    if args.command == "ingest":
        print(f"{args.table}\t{INGESTS[args.table](spark, args.path, warehouse).count()}")
    elif args.command == "refresh":
        _report(daily_modelling_refresh(spark, args.folder, warehouse))
    else:
        _report(full_warehouse_refresh(spark, dict(args.sources), warehouse))


if __name__ == "__main__":
    main()
