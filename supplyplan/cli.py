"""Command-line interface: ``python -m supplyplan <job> <data folder> [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame

from supplyplan.catalog import jobs
from supplyplan.operators.group_sheets import GroupSheet
from supplyplan.plans.reports import REPORTS
from supplyplan.plans.weekly_run import ReportsFailedError
from supplyplan.schemas import InputError
from supplyplan.session import build_session, tune_shuffle_partitions
from supplyplan.settings import (
    DEFAULT_SETTINGS,
    OrderSettings,
    Settings,
    StreamSettings,
)

# Options passed only to jobs with a parameter of the same name. Required if that parameter has no default.
JOB_OPTIONS = {
    "output_dir": {
        "required": True,
        "help": "where to publish; the same folder and run time resume a run",
    },
    "reports": {
        "nargs": "+",
        "choices": list(REPORTS),
        "help": "the reports to run (default: all)",
    },
    "export_dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "the exports to load (default: all)",
    },
    "desk_id": {"type": int, "help": "the desk to take"},
    "group_id": {"help": "the group to show"},
    "block": {
        "choices": GroupSheet._fields,
        "help": "the part of the group's sheet to show (default: bom)",
    },
    "table": {"help": "the input table whose sheet to read"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, show or save its result, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("supplyplan").setLevel(logging.INFO)
    job = jobs()[args.job]
    job_args = {name: getattr(args, name, None) for name in JOB_OPTIONS} | {
        "settings": _build_settings(args)
    }
    job_params = inspect.signature(job).parameters
    kwargs = {
        name: value
        for name, value in job_args.items()
        if name in job_params and value is not None
    }
    spark = build_session(args.master)
    tune_shuffle_partitions(spark, args.data_dir)
    try:
        _output_result(job(spark, args.data_dir, **kwargs), args)
    except (InputError, ReportsFailedError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="the folder of input tables or of XLSX files")
    common.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new folder, not the screen",
    )
    common.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet", help="how to save it"
    )

    planning = common.add_argument_group("planning")
    planning.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="such as 2024-10-16T20:00 (default: now)",
    )
    planning.add_argument(
        "--horizon-weeks", type=int, default=DEFAULT_SETTINGS.horizon_weeks
    )
    planning.add_argument(
        "--alert-weeks", type=int, default=DEFAULT_SETTINGS.alert_weeks
    )
    planning.add_argument("--factory", default=DEFAULT_SETTINGS.factory)
    planning.add_argument(
        "--first-export-week",
        type=date.fromisoformat,
        help="take the export's columns as weeks from this one",
    )
    planning.add_argument(
        "--allow-missing-export",
        action="store_true",
        help="count it as 0 instead of stopping",
    )
    planning.add_argument(
        "--poll-seconds",
        type=int,
        help="keep a stream running and look for files this often",
    )

    orders = common.add_argument_group("purchase orders")
    for field in fields(OrderSettings):
        arg_spec = (
            {"action": "store_true"}
            if field.type is bool
            else {"default": field.default}
        )
        orders.add_argument(_to_cli_flag(field.name), **arg_spec)

    parser = argparse.ArgumentParser(
        prog="supplyplan", description="Component supply planning on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in JOB_OPTIONS:
                required = {"required": parameter.default is parameter.empty}
                subparser.add_argument(
                    _to_cli_flag(option), **required | JOB_OPTIONS[option]
                )
    return parser


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        run_at=args.run_at or datetime.now(),
        horizon_weeks=args.horizon_weeks,
        alert_weeks=args.alert_weeks,
        factory=args.factory,
        first_export_week=args.first_export_week,
        require_export=not args.allow_missing_export,
        orders=OrderSettings(
            **{field.name: getattr(args, field.name) for field in fields(OrderSettings)}
        ),
        streams=StreamSettings(poll_seconds=args.poll_seconds),
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save is None:
        result.show(truncate=40)
    elif args.format == "parquet":
        result.write.parquet(args.save)
    else:
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        result.write.csv(args.save, header=True, escape='"', **whitespace_options)
