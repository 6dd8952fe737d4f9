"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from chartlab.catalog import find_jobs
from chartlab.session import build_session
from chartlab.sources.tables import publish

OPTION_HELP = {
    "data_dir": "folder with the input tables, each NAME.parquet or a table that a job wrote",
    "store_dir": "folder of the store",
    "landing_dir": "folder in which each input's files land under NAME/",
    "report_dir": "folder for the CSV reports",
    "output_dir": "folder for the tables that the job publishes",
    "archive_dir": "folder of the entry archive, which chart jobs can take as their data folder",
    "quarantine_dir": "folder for the originals of the rows that are removed or changed",
    "vocabulary_file": "SentencePiece model whose pieces and scores are used",
    "model_dir": "folder for the fitted model",
    "files_per_batch": "most files to take from each input in one batch",
    "single_batch": "stop after one batch and leave the rest to the next run",
    "limit": "most items that each job takes in one run",
    "runs": "how many times to run the jobs",
    "legacy": "sort counts as text and label unknown flags as explicit, as older figures did",
}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to all music-chart jobs."""
    parser = argparse.ArgumentParser(prog="chartlab", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            epilog="An optional folder that is left out is a scratch folder, removed at the end.",
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--result-dir", help="publish the result here instead of showing it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to show"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run one job and show or publish its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, job, result_dir, num_rows = map(
        options.pop, ("name", "job", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chartlab").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if result_dir:
        publish(result, result_dir, name)
    else:
        result.show(num_rows, truncate=60)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = typing.get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        type_hint = type_hints[parameter.name]
        if type_hint is bool:
            parser.add_argument(
                flag, action="store_true", help=OPTION_HELP[parameter.name]
            )
        else:
            parser.add_argument(
                flag,
                type=int if type_hint in (int, int | None) else str,
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=OPTION_HELP[parameter.name],
            )
