"""The arguments that several commands take, and the objects that they name."""

from __future__ import annotations

import tomllib
from argparse import Action, ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from quayside.jobs.table_load import FeedRules
from quayside.session import build_session
from quayside.tables import Lakehouse, Table


def add_command(
    commands: Action,
    name: str,
    handler: Callable[[Namespace], bool | None],
    *shared: Callable[[ArgumentParser], None],
) -> ArgumentParser:
    """The handler's docstring is the command's help. A handler returns True if part of its work failed."""
    parser = commands.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(handler=handler)
    for add_arguments in shared:
        add_arguments(parser)
    return parser


def takes_lakehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lakehouse", required=True, help="the folder under which tables are stored"
    )
    parser.add_argument("--prefix", default="", help="goes before the namespace names")


def takes_table(parser: ArgumentParser) -> None:
    takes_lakehouse(parser)
    parser.add_argument(
        "--table", required=True, help="the dataset whose raw table is meant"
    )


def takes_landing_root(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing-root",
        required=True,
        help="the folder that holds <interval>/<dataset>/",
    )


def takes_rules(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules",
        type=_rules_file,
        default={},
        help="a TOML file with a section per dataset",
    )


def session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def lakehouse_of(args: Namespace) -> Lakehouse:
    """The lakehouse with all its tables in the catalog, whether or not that catalog outlives a command."""
    lakehouse = Lakehouse(session(), args.lakehouse, args.prefix)
    lakehouse.restore()
    return lakehouse


def table_of(args: Namespace) -> Table:
    return lakehouse_of(args).raw(args.table)


def positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"'{text}' is not a positive whole number")
    return int(text)


def _rules_file(path: str) -> dict[str, FeedRules]:
    try:
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return {dataset: FeedRules(**section) for dataset, section in sections.items()}
    except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
        raise ArgumentTypeError(f"{path}: {error}") from error
