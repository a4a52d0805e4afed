"""Run any report or job from the command line: ``python -m fleetlens <name> --source <folder>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, datetime, timedelta
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fleetlens.registry import FILE_LOADERS, REPORTS, Report
from fleetlens.session import build_session
from fleetlens.sinks.files import CSV_DIALECT
from fleetlens.sinks.run_log import RunLog
from fleetlens.sources.tables import catalog_source

COMMANDS = REPORTS | FILE_LOADERS
CATALOG_PREFIX = "catalog:"

# Columns that rankings are partitioned by, and per-report sort orders that put urgent rows first.
RANKING_GROUP_COLUMNS = ("server_id", "captured_at", "period_start", "board")
REPORT_SORT_ORDERS = {
    "morning_job_check": ("server_id", "run_status"),
    "last_backup_matrix": ("server_id", "last_full"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parameters = vars(build_parser().parse_args(argv))
    name, save_path, file_format, num_rows = map(
        parameters.pop, ("name", "save", "format", "show")
    )
    source, order_by, run_log = map(parameters.pop, ("source", "order_by", "run_log"))
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    if source.startswith(CATALOG_PREFIX):
        source = catalog_source(spark, source.removeprefix(CATALOG_PREFIX))
    with RunLog(spark, run_log).following_streams() if run_log else nullcontext():
        result = COMMANDS[name](spark, source, **parameters)
    if save_path is None:
        sort_for_display(result, order_by or REPORT_SORT_ORDERS.get(name)).show(
            num_rows, truncate=60
        )
    else:
        options = {"header": "true", **CSV_DIALECT} if file_format == "csv" else {}
        output_df = sort_for_display(result, order_by) if order_by else result
        output_df.write.save(save_path, file_format, **options)


def sort_for_display(
    result: DataFrame, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Sort by the ``order_by`` columns (``name`` or ``name:desc``), then by all other columns.

    Reports return unsorted rows. By default, rankings are sorted by their partition columns, such
    as the server, and then by rank.
    """
    if not order_by:
        rank_cols = [name for name in result.columns if name.endswith("_rank")]
        order_by = [
            name
            for name in RANKING_GROUP_COLUMNS
            if rank_cols and name in result.columns
        ] + rank_cols
    sort_keys = (
        desc(key.removesuffix(":desc")) if key.endswith(":desc") else key
        for key in order_by
    )
    return result.orderBy(*sort_keys, *result.columns)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per report and one option per report parameter."""
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, report in COMMANDS.items():
        description = inspect.getdoc(report)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        tables_help = f"folder with the exported tables, or {CATALOG_PREFIX}<schema>"
        source_help = tables_help if name in REPORTS else "path of the raw files"
        command.add_argument("--source", required=True, help=source_help)
        command.add_argument(
            "--run-log", help="folder in which to note every batch of a stream"
        )
        command.add_argument(
            "--save", help="new folder for the result; without it, it is shown"
        )
        command.add_argument(
            "--format", default="parquet", choices=("parquet", "csv", "json")
        )
        command.add_argument("--show", default=20, type=int, help="rows to show")
        command.add_argument(
            "--order-by", nargs="+", metavar="COLUMN[:desc]", help="sort by these"
        )
        _add_parameters(command, report)
    return parser


def _add_parameters(command: argparse.ArgumentParser, report: Report) -> None:
    _spark, _source, *parameters = inspect.signature(report).parameters.values()
    for parameter in parameters:
        command.add_argument(
            "--" + parameter.name.replace("_", "-"),
            default=parameter.default,
            help="default: %(default)s",
            **_get_argument_options(parameter.annotation),
        )


def _get_argument_options(annotation) -> dict:
    if get_origin(annotation) is UnionType:
        (annotation,) = (arg for arg in get_args(annotation) if arg is not NoneType)
    if get_origin(annotation) is Sequence:
        return {"nargs": "*", **_get_argument_options(*get_args(annotation))}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is timedelta:
        return {
            "type": lambda seconds: timedelta(seconds=float(seconds)),
            "metavar": "SECONDS",
        }
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }
