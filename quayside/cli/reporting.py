"""Commands that yield a result set: reports on a live landing tree, and the end-to-end runs over an export."""

from __future__ import annotations

import inspect
from argparse import Action, ArgumentParser, Namespace

from pyspark.sql import DataFrame

from quayside.cli.arguments import add_command, positive, session, takes_landing_root
from quayside.jobs import landing_watch
from quayside.operators import discovery
from quayside.plans.index import RUNS
from quayside.sources.landing import list_tree

_TREE_REPORTS = {
    "inventory": discovery.folder_inventory,
    "formats": discovery.folder_formats,
    "unread": landing_watch.unread_files,
    "gaps": landing_watch.delivery_gaps,
    "volumes": landing_watch.volume_anomalies,
    "sizes": landing_watch.file_size_quantiles,
}


def add_commands(commands: Action) -> None:
    tree = add_command(commands, "inspect", _inspect, takes_landing_root, _takes_output)
    tree.add_argument("report", choices=_TREE_REPORTS)

    add_command(commands, "runs", _list_runs)
    run = add_command(commands, "run", _run, _takes_output)
    run.add_argument(
        "name", choices=RUNS, metavar="name", help="one of those that 'runs' lists"
    )
    run.add_argument(
        "--data-dir", required=True, help="the folder with the exported feed tables"
    )


def _inspect(args: Namespace) -> None:
    """Report on a landing tree from its listing, without opening a file."""
    _deliver(_TREE_REPORTS[args.report](list_tree(session(), args.landing_root)), args)


def _list_runs(_: Namespace) -> None:
    """List the end-to-end runs and what each returns."""
    for name, run in RUNS.items():
        print(name, inspect.getdoc(run).splitlines()[0], sep="\t")


def _run(args: Namespace) -> None:
    """Start one end-to-end run over an export of the feeds."""
    _deliver(RUNS[args.name](session(), args.data_dir), args)


def _takes_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--rows",
        type=positive,
        default=50,
        help="how many rows to show without --output",
    )


def _deliver(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
