"""Command-line interface for schedulers. Exits with code 1 if any operation was rejected or failed."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from quayside.cli import loading, reporting, upkeep
from quayside.errors import QuaysideError


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Load landed files into raw lakehouse tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command_module in (loading, upkeep, reporting):
        command_module.add_commands(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    try:
        failed = args.handler(args)
    except (QuaysideError, FileExistsError) as error:
        print(f"quayside: {error}", file=sys.stderr)
        return 1
    return 1 if failed else 0
