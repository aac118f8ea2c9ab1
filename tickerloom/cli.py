"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from tickerloom.plans import (
    allocation,
    collection,
    correlations,
    decisions,
    features,
    portfolios,
    prices,
    reports,
    scoring,
    sentiment,
    training,
)
from tickerloom.runtime import build_session
from tickerloom.sources.folders import Output
from tickerloom.streaming import news as news_streams
from tickerloom.streaming import prices as price_streams
from tickerloom.streaming.batches import AVAILABLE_NOW, Pace

_JOB_MODULES = [
    collection,
    prices,
    features,
    correlations,
    portfolios,
    allocation,
    training,
    scoring,
    sentiment,
    decisions,
    reports,
    price_streams,
    news_streams,
]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    if list(inspect.signature(job).parameters)[:2]
    in (["spark", "input_dir"], ["spark", "output_dir"])
}

_OPTIONS = {
    "symbols": {"nargs": "+", "help": "run for these symbols only"},
    "risk_free_rate": {"type": float, "help": "yearly risk-free return"},
    "periods_per_year": {"type": int, "help": "bars in a year"},
    "hhi_multiple": {
        "type": float,
        "help": "highest concentration, as a multiple of that of equal weights",
    },
    "threshold": {"type": float, "help": "lowest absolute correlation"},
    "min_days": {"type": int, "help": "fewest days that a pair must share"},
    "step": {"type": float, "help": "share by which a decision moves a weight"},
    "chat_model": {"type": resolve_name, "help": "the chat model, as module:function"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "tickerloom", description="Daily market data, forecasts and portfolio risk."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        if "input_dir" in parameters:
            subparser.add_argument(
                "--input",
                dest="input_dir",
                required=True,
                help="folder of the input tables",
            )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="folder for the job's tables",
        )
        for option in _OPTIONS:
            if option in parameters:
                flag = "--" + option.replace("_", "-")
                subparser.add_argument(
                    flag, default=parameters[option].default, **_OPTIONS[option]
                )
        if "pace" in parameters:
            subparser.add_argument(
                "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
            )
            subparser.add_argument(
                "--every",
                help="keep running with a batch at this interval, such as '1 minute'",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its first rows. If the job writes no tables, save its result under the job name."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    job = JOBS[name]
    spark = build_session(f"tickerloom {name}")
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, **options)
    else:
        result_df = Output(spark, options.pop("output_dir")).publish(
            name, job(spark, **options)
        )
    result_df.show()
