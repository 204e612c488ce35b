"""Prepare text corpora for language-model training on Spark."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from vegloom.llm import queries
from vegloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job from ``queries`` and write its output to a new directory."""
    args = _build_parser().parse_args(argv)
    if "folder" in inspect.signature(args.job).parameters:
        args.job(build_session(), args.tables, folder=args.out)
    else:
        args.job(build_session(), args.tables).write.parquet(args.out)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m vegloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            help_text = job.__doc__.replace("%", "%%")
            subparser = subparsers.add_parser(
                name, help=help_text, description=job.__doc__
            )
            subparser.add_argument(
                "--tables", required=True, help="folder of <table>.parquet inputs"
            )
            subparser.add_argument(
                "--out", required=True, help="new folder for the output"
            )
            subparser.set_defaults(job=job)
    return parser


if __name__ == "__main__":
    main()
