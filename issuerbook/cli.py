"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from issuerbook.jobs import (
    companies,
    financials,
    market,
    pages,
    quality,
    refresh,
    research,
    wide,
)
from issuerbook.session import create_session
from issuerbook.streaming import jobs as streams

_OPTION_HELP = {
    "new_codes_only": "parse only the pages of tracked companies that the history does not know yet",
    "overview": "publish the company overview even if the warehouse has none yet",
    "keep_equal_values": "keep a share under every date even if it did not change",
    "averaged": "average the distinct values of all snapshots instead of taking the newest",
    "every": "keep running, and look for new files at this interval, such as '5 minutes'",
}


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in (
            companies,
            financials,
            wide,
            market,
            pages,
            refresh,
            quality,
            research,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="issuerbook", description="Run a company-data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--landing", required=True, help="the folder with the raw tables"
        )
        parameters = inspect.signature(job).parameters
        if "warehouse" in parameters:
            subparser.add_argument(
                "--warehouse",
                help="the folder of the stored tables (default: a scratch folder)",
            )
        for option, help_text in _OPTION_HELP.items():
            if option in parameters:
                action = (
                    "store_true" if parameters[option].default is False else "store"
                )
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", action=action, help=help_text
                )
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("issuerbook").setLevel(logging.INFO)
    result_df = all_jobs()[job_name](
        create_session(f"issuerbook {job_name}"), **options
    )
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()
