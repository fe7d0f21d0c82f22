"""``python -m quayside.llm <run> --data-dir <export> --output <folder>`` stores a corpus run's result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from quayside.cli.arguments import session
from quayside.llm.runs import RUNS


def main(arguments: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m quayside.llm",
        description="Apply a corpus operator to an export.",
    )
    commands = parser.add_subparsers(required=True, metavar="run")
    for run in RUNS:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.add_argument(
            "--data-dir", required=True, help="the folder that holds <table>.parquet"
        )
        command.add_argument(
            "--output", required=True, help="a folder that doesn't exist yet"
        )
        command.set_defaults(run=run)
    args = parser.parse_args(arguments)
    args.run(session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
