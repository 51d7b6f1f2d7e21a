"""The command line: one command per layer, each finding its input in the warehouse."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import functions as F

from tiermart.model import SOURCE_TABLES
from tiermart.plans.alerts import make_webhook_handler
from tiermart.plans.bronze import extract, load_bronze
from tiermart.plans.correction import correct_bronze
from tiermart.plans.gold import build_gold, resume_gold
from tiermart.plans.outcomes import NoInputError, RunSummary
from tiermart.plans.quarantine import screen_snapshot
from tiermart.plans.refresh import refresh
from tiermart.plans.retention import expire_snapshots
from tiermart.plans.silver import build_silver, resume_silver
from tiermart.quality.rules import MIN_GEOLOCATION_RATIO
from tiermart.session import session_builder
from tiermart.sources.csv import read_csv
from tiermart.storage.catalog import FAILED
from tiermart.storage.logs import JsonFormatter
from tiermart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _parse_file_mapping(text: str) -> tuple[str, str]:
    table, _, filename = text.partition("=")
    if table not in SOURCE_TABLES or not filename:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME with one of {list(SOURCE_TABLES)}"
        )
    return table, filename


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiermart", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument("--alert-webhook", metavar="URL", help="also post alerts here")
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    descriptions = {
        "extract": "describe a delivered folder of CSV files in a manifest",
        "bronze": "load the last extracted delivery; given a folder, extract that first",
        "silver": "build the typed tables, by default for the newest snapshot",
        "gold": "build the star schema, by default for the last good silver snapshot",
        "screen": "publish a snapshot's valid rows and quarantine the others",
        "refresh": "take a delivered folder through bronze, silver and gold",
    }
    for name, description in descriptions.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        target = subparser.add_mutually_exclusive_group()
        target.add_argument(
            "--snapshot-id", help="the snapshot to work on, or to name a delivery"
        )
        if name in ("silver", "gold"):
            target.add_argument(
                "--resume", metavar="RUN_ID", help="finish this run instead"
            )
        if name in ("bronze", "silver", "gold"):
            subparser.add_argument("--run-id", help="the ID to give the new run")
        if name in ("extract", "bronze", "refresh"):
            subparser.add_argument("folder", nargs="?" if name == "bronze" else None)
            subparser.add_argument(
                "--file",
                type=_parse_file_mapping,
                action="append",
                default=[],
                metavar="TABLE=NAME",
                help="where a table's file is not called TABLE.csv",
            )
        if name in ("bronze", "refresh"):
            subparser.add_argument(
                "--check-headers",
                action="store_true",
                help="fail files with unexpected headers",
            )
        if name in ("silver", "refresh"):
            subparser.add_argument(
                "--min-geolocation-ratio",
                type=float,
                default=MIN_GEOLOCATION_RATIO,
                help="least number of zip prefixes per raw point",
            )

    correct = subparsers.add_parser(
        "correct", help="replace a bronze version and rebuild from it"
    )
    correct.add_argument("table", choices=list(SOURCE_TABLES))
    correct.add_argument("path", help="the corrected CSV file, or a folder of them")
    correct.add_argument("--snapshot-id", required=True, help="the version to replace")
    expire = subparsers.add_parser(
        "expire", help="unpublish old snapshots and list their folders"
    )
    expire.add_argument(
        "--keep", type=int, default=1, help="how many of the newest to retain"
    )
    return parser


def _run_command(warehouse: Warehouse, args: argparse.Namespace) -> list[RunSummary]:
    alert_options = {
        "alert_handlers": (
            [make_webhook_handler(args.alert_webhook)] if args.alert_webhook else []
        )
    }
    if args.command in ("extract", "bronze") and args.folder:
        manifest = extract(warehouse, args.folder, args.snapshot_id, dict(args.file))
        print(
            json.dumps(
                {"snapshot_id": manifest.snapshot_id, "tables": list(manifest.tables)}
            )
        )
    match args.command:
        case "bronze":
            options = {"check_headers": args.check_headers, **alert_options}
            return [load_bronze(warehouse, args.snapshot_id, args.run_id, **options)]
        case "silver":
            options = {
                "min_geolocation_ratio": args.min_geolocation_ratio,
                **alert_options,
            }
            if args.resume:
                return [resume_silver(warehouse, args.resume, **options)]
            return [build_silver(warehouse, args.snapshot_id, args.run_id, **options)]
        case "gold":
            if args.resume:
                return [resume_gold(warehouse, args.resume, **alert_options)]
            return [
                build_gold(warehouse, args.snapshot_id, args.run_id, **alert_options)
            ]
        case "correct":
            df = read_csv(warehouse.spark, args.path, SOURCE_TABLES[args.table])
            df = df.withColumn("_source_file", F.lit(args.path))
            return correct_bronze(
                warehouse, args.table, args.snapshot_id, df, **alert_options
            )
        case "expire":
            print(
                json.dumps(
                    {"unused_folders": expire_snapshots(warehouse, args.keep).left}
                )
            )
        case "screen":
            return [screen_snapshot(warehouse, args.snapshot_id, **alert_options)]
        case "refresh":
            delivery_args = (
                args.folder,
                args.snapshot_id,
                dict(args.file),
                args.check_headers,
            )
            return refresh(
                warehouse, *delivery_args, args.min_geolocation_ratio, **alert_options
            )
    return []


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print run summaries as JSON. Return 1 on a failed run or missing input."""
    args = _build_parser().parse_args(argv)
    handler = logging.StreamHandler()
    handler.setFormatter(JsonFormatter())
    logging.basicConfig(handlers=[handler])
    logging.getLogger("tiermart").setLevel(args.log_level)

    warehouse = Warehouse(session_builder().getOrCreate(), args.warehouse)
    try:
        summaries = _run_command(warehouse, args)
    except NoInputError as exc:
        logger.error("nothing to do: %s", exc)
        return 1
    for summary in summaries:
        print(json.dumps(summary.figures()))
    return int(any(summary.status == FAILED for summary in summaries))
