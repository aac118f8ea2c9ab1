"""CLI entry point for the corpus jobs: ``python -m tickerloom.llm JOB --input FOLDER --output FOLDER``."""

import argparse
from inspect import signature

from tickerloom.llm.queries import JOBS
from tickerloom.runtime import build_session
from tickerloom.sources.folders import Output

_OPTIONS = {
    "seed_table": "input table of trusted and blocked hosts",
    "topic_column": "column with given topics",
}


def main(argv: list[str] | None = None) -> None:
    """Run one job, write its result to a table named after the job, and show the first rows.

    Any other tables the job produces are written to the same output folder.
    """
    parser = argparse.ArgumentParser(
        "tickerloom.llm",
        description="Prepare a text corpus for language-model training.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the job's table"
        )
        for option in _OPTIONS.keys() & signature(job).parameters:
            subparser.add_argument(
                "--" + option.replace("_", "-"), help=_OPTIONS[option]
            )
    args = parser.parse_args(argv)

    job, spark = JOBS[args.job], build_session(f"tickerloom {args.job}")
    available_kwargs = vars(args) | {
        "cache_dir": args.output,
        "output_dir": args.output,
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in signature(job).parameters
    }
    Output(spark, args.output).publish(
        args.job, job(spark, args.input, **job_kwargs)
    ).show()


if __name__ == "__main__":
    main()
