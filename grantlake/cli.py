"""Command-line interface: ``python -m grantlake --lake FOLDER COMMAND``. Outputs JSON Lines."""

import argparse
import json
import logging
import os
from collections.abc import Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from grantlake.functions.vectors import DIMS
from grantlake.operators.neighbours import METRICS
from grantlake.plans.catalog import PAGE_SIZE, build_project_catalog
from grantlake.plans.gold import GOLD_TABLES
from grantlake.plans.lake import FOLDERS, Lake
from grantlake.plans.lineage import TABLE_DEPENDENCIES
from grantlake.plans.publish import sync_gold
from grantlake.plans.refresh import (
    refresh,
    refresh_gold,
    refresh_search,
    refresh_silver,
    refresh_wide_star,
)
from grantlake.plans.silver import ExportFormat
from grantlake.plans.uploads import file_listing
from grantlake.plans.wide import WIDE_TABLES
from grantlake.search.collection import SearchCollection
from grantlake.search.documents import read_gold_documents, with_search_text
from grantlake.search.encoders import HashingEncoder, TextEncoder
from grantlake.search.requests import DEFAULT_K, MAX_K, REQUEST_SCHEMA
from grantlake.search.semantic import fit_model, load_model, save_model
from grantlake.session import build_session
from grantlake.sources.inline import create_local_dataframe
from grantlake.sources.scratch import scratch_scope
from grantlake.sources.tables import Table
from grantlake.sources.warehouse import Warehouse
from grantlake.streaming.watcher import BronzeWatcher

# Read from the environment because command-line arguments are visible to other users on the host.
PASSWORD_ENV_VAR = "GRANTLAKE_WAREHOUSE_PASSWORD"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "sync" and not args.warehouse:
        parser.error("sync needs --warehouse")
    if args.command == "fit" and not args.model:
        parser.error("fit needs --model")
    spark = build_session(args.master)
    folder_overrides = {
        name: getattr(args, name) for name in FOLDERS if getattr(args, name)
    }
    export_format = ExportFormat(args.null, args.date_format, args.decimal_mark)
    lake = Lake.at(spark, args.lake, exports=export_format, **folder_overrides)
    auth = (
        {"password": os.environ[PASSWORD_ENV_VAR]}
        if PASSWORD_ENV_VAR in os.environ
        else {}
    )
    warehouse = Warehouse(spark, args.warehouse, auth) if args.warehouse else None
    with scratch_scope(spark):
        _run_command(args, lake, warehouse)


def _run_command(
    args: argparse.Namespace, lake: Lake, warehouse: Warehouse | None
) -> None:
    spark = lake.spark

    def get_encoder() -> TextEncoder:
        return (
            load_model(Table(spark, args.model))
            if args.model
            else HashingEncoder(args.dims)
        )

    match args.command:
        case "refresh":
            results = refresh(
                lake, args.files or None, warehouse, get_encoder(), args.switch_encoder
            )
            _print_records(map(asdict, results))
        case "silver":
            _print_records(map(asdict, refresh_silver(lake, args.files or None)))
        case "gold":
            _print_records(map(asdict, refresh_gold(lake, args.tables or None)))
        case "wide":
            _print_records(map(asdict, refresh_wide_star(lake)))
        case "sync":
            _print_records(
                load._asdict()
                for load in sync_gold(lake, warehouse, args.tables or None)
            )
        case "index":
            _print_records(
                [asdict(refresh_search(lake, get_encoder(), args.switch_encoder))]
            )
        case "fit":
            model = fit_model(with_search_text(read_gold_documents(lake)), args.dims)
            save_model(model, Table(spark, args.model))
            _print_records([{"encoder": model.name, "dims": model.dims}])
        case "poll":
            _print_records(
                map(
                    asdict,
                    BronzeWatcher(lake, warehouse, get_encoder()).poll(args.force),
                )
            )
        case "watch":
            watcher = BronzeWatcher(lake, warehouse, get_encoder())
            watcher.start(f"{args.seconds} seconds").awaitTermination()
        case "files":
            _print_rows(file_listing(spark, lake.bronze).orderBy("position"))
        case "catalog":
            _print_rows(
                build_project_catalog(lake, args.country, args.year, args.limit)
            )
        case "search":
            filters = (args.country, args.year_min, args.year_max)
            request = (1, args.q, args.k, args.vector_only, *filters)
            requests = create_local_dataframe(spark, [request], REQUEST_SCHEMA)
            hits = SearchCollection(spark, lake.search, get_encoder()).search(
                requests, args.metric
            )
            _print_rows(hits.drop("request_id").orderBy("rank"))
        case "sql":
            lake.create_views([*TABLE_DEPENDENCIES, *WIDE_TABLES])
            _print_rows(spark.sql(args.statement))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("grantlake", description="Run a job on a lake.")
    parser.add_argument(
        "--lake", required=True, help="the folder that holds the layers"
    )
    for name in FOLDERS:
        parser.add_argument(
            f"--{name}", help=f"the {name} folder, if it is not LAKE/{name}"
        )
    parser.add_argument(
        "--warehouse", help=f"a JDBC URL; any password is in ${PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--model", help="the folder of a saved encoder; default: word hashing"
    )
    parser.add_argument(
        "--dims", type=int, default=DIMS, help="the width for hashing and for fit"
    )
    parser.add_argument(
        "--null", action="append", default=[], help="a cell that means no value"
    )
    parser.add_argument(
        "--date-format", action="append", default=[], help="such as dd/MM/yyyy"
    )
    parser.add_argument("--decimal-mark", help="accepted in amounts besides the point")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        return subparsers.add_parser(name, help=description, description=description)

    files_kwargs = {
        "nargs": "*",
        "metavar": "FILE",
        "help": "the exports that changed; default: all",
    }
    tables_kwargs = {
        "nargs": "*",
        "metavar": "TABLE",
        "choices": list(GOLD_TABLES),
        "help": "default: all",
    }
    switch_kwargs = {
        "action": "store_true",
        "help": "embed the collection again if its encoder differs",
    }
    refresh_parser = add_command("refresh", "carry exports through every layer")
    refresh_parser.add_argument("files", **files_kwargs)
    refresh_parser.add_argument("--switch-encoder", **switch_kwargs)
    add_command("silver", "clean exports into silver").add_argument(
        "files", **files_kwargs
    )
    add_command("gold", "build gold from silver").add_argument(
        "tables", **tables_kwargs
    )
    add_command("wide", "build the wide star from silver and gold")
    add_command("sync", "publish gold to the warehouse").add_argument(
        "tables", **tables_kwargs
    )
    index_parser = add_command(
        "index", "upsert the gold projects into the search collection"
    )
    index_parser.add_argument("--switch-encoder", **switch_kwargs)
    add_command("fit", "learn an encoder from the gold projects and save it as --model")
    add_command("poll", "refresh what changed since the last poll").add_argument(
        "--force", action="store_true", help="refresh every export"
    )
    add_command("watch", "keep polling").add_argument("--seconds", type=int, default=60)
    add_command("files", "list the files in bronze")
    add_command("sql", "query the stored tables with Spark SQL").add_argument(
        "statement"
    )

    catalog_parser = add_command(
        "catalog", "list projects with their programmes and countries"
    )
    catalog_parser.add_argument("--country", help="a participant's country")
    catalog_parser.add_argument("--year", type=int)
    catalog_parser.add_argument("--limit", type=int, default=PAGE_SIZE)

    search_parser = add_command("search", "search the projects")
    search_parser.add_argument("q", help="the words to look for")
    search_parser.add_argument(
        "-k", type=int, default=DEFAULT_K, choices=range(1, MAX_K + 1), metavar="K"
    )
    search_parser.add_argument("--vector-only", action="store_true")
    search_parser.add_argument("--metric", choices=METRICS, default="cosine")
    search_parser.add_argument("--country", help="the project's country, exactly")
    search_parser.add_argument("--year-min", type=_parse_year)
    search_parser.add_argument("--year-max", type=_parse_year)
    return parser


def _parse_year(text: str) -> int:
    if int(text) < 0:
        raise argparse.ArgumentTypeError("a year cannot be negative")
    return int(text)


def _print_rows(rows: DataFrame) -> None:
    _print_records(row.asDict(recursive=True) for row in rows.toLocalIterator())


def _print_records(records: Iterable[dict]) -> None:
    for record in records:
        print(json.dumps(record, ensure_ascii=False, default=str))
