"""Command-line interface: `python -m valuewatch JOB DATA_DIR [options]`. Options are derived from job parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from valuewatch.catalog import Job, jobs
from valuewatch.errors import JobError
from valuewatch.session import build_session
from valuewatch.streaming.runner import Pace

_CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job, eval_str=True).parameters.values())[
        2:
    ]:
        flag = f"--{parameter.name.replace('_', '-')}"
        param_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        kwargs = {
            "default": parameter.default,
            "help": None if parameter.default is None else "default: %(default)s",
        }
        if param_type is Pace:
            parser.add_argument(
                "--interval",
                help="keep running, with a batch every so often, such as '30 seconds'",
            )
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most input files that one batch takes",
            )
        elif param_type is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        else:
            parser.add_argument(flag, type=_CONVERTERS[param_type], **kwargs)


def build_parser(
    available_jobs: Mapping[str, Job] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to the jobs in the catalog."""
    parser = argparse.ArgumentParser(
        prog="valuewatch", description="Run one job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((available_jobs or jobs()).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="store the whole result as a new Parquet table",
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, available_jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the job named in `argv`. Return exit status 1 if it raises `JobError`, or 0 on success."""
    options = vars(build_parser(available_jobs).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("files_per_batch"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("valuewatch").setLevel(logging.INFO)
    try:
        result_df = job(build_session(f"valuewatch {job.__name__}"), **options)
    except JobError as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=False)
    return 0
