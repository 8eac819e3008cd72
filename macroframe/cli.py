"""Run a job from the command line: ``python -m macroframe JOB DATA_DIR [options]``.

Options map to the job's keyword parameters. Specify a model or any other object as ``module:attribute``.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from macroframe.defaults import run_date, run_time
from macroframe.jobs import JOBS
from macroframe.schemas import DAILY_TABLES, DailyTable
from macroframe.session import build_session

RUN_TIME_OPTIONS = {"today": run_date, "now": run_time}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, master, output_path, num_rows = (
        options.pop(name) for name in ("job", "master", "output", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")

    result_df = JOBS[job_name](build_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=80)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="macroframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.partition("\n")[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print when there is no --output",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if param_type is DataFrame:
        return

    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        kwargs = {"nargs": "+", "type": _get_option_parser(get_args(param_type)[0])}
    else:
        kwargs = {"type": _get_option_parser(param_type)}
    default = argparse.SUPPRESS
    if parameter.name in RUN_TIME_OPTIONS:
        default, kwargs["help"] = (
            RUN_TIME_OPTIONS[parameter.name](),
            "default: by the clock, in UTC",
        )
    elif isinstance(parameter.default, (int, float, date)):
        kwargs["help"] = f"default: {parameter.default}"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", default=default, **kwargs
    )


def _get_option_parser(param_type: type) -> Callable[[str], object]:
    if param_type in (str, int, float):
        return param_type
    if param_type in (date, datetime):
        return param_type.fromisoformat
    return _resolve_daily_table if param_type is DailyTable else pkgutil.resolve_name


def _resolve_daily_table(name: str) -> DailyTable:
    tables = {table.name: table for table in DAILY_TABLES}
    if name not in tables:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(tables)}")
    return tables[name]
