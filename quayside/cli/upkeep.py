"""Commands for inspecting and maintaining a single raw table."""

from __future__ import annotations

from argparse import Action, Namespace

from quayside.cli.arguments import add_subcommand, positive, get_raw_table, takes_table
from quayside.jobs import maintenance
from quayside.jobs.rewrites import erase_rows
from quayside.jobs.table_load import count_partition_rows, preview
from quayside.sources.lines import filter_non_blank_lines
from quayside.tables.load_log import read_log
from quayside.tables.serving import enable_serving


def add_commands(subparsers: Action) -> None:
    add_subcommand(subparsers, "preview", _preview, takes_table).add_argument(
        "--rows", type=positive, default=10
    )
    add_subcommand(subparsers, "count", _count, takes_table).add_argument(
        "--ingested-date"
    )
    add_subcommand(subparsers, "history", _history, takes_table)
    add_subcommand(subparsers, "serve", _create_serving_view, takes_table)
    add_subcommand(subparsers, "undo", _rollback, takes_table)

    compact_parser = add_subcommand(subparsers, "compact", _compact, takes_table)
    compact_parser.add_argument(
        "--target-mib", type=positive, default=maintenance.TARGET_FILE_BYTES >> 20
    )

    erase_parser = add_subcommand(subparsers, "erase", _delete_rows, takes_table)
    erase_parser.add_argument("--column", required=True)
    erase_parser.add_argument(
        "--keys", required=True, help="a text file or folder with one value per line"
    )

    expired_parser = add_subcommand(
        subparsers, "expired", _list_expired_folders, takes_table
    )
    expired_parser.add_argument(
        "--undoable-loads",
        type=positive,
        default=0,
        help="keep what undoing so many loads takes",
    )
    expired_parser.add_argument(
        "--kept-versions",
        type=positive,
        default=1,
        help="keep so many versions of each partition",
    )


def _preview(args: Namespace) -> None:
    """Show a few rows."""
    preview(get_raw_table(args).read(), args.rows).show(args.rows, truncate=False)


def _count(args: Namespace) -> None:
    """Count the rows in each partition, or in a single partition."""
    for row in sorted(
        count_partition_rows(get_raw_table(args).read(), args.ingested_date).collect()
    ):
        print(*row, sep="\t")


def _history(args: Namespace) -> None:
    """List the table's loads and the columns that they added or narrowed."""
    log_df = read_log(get_raw_table(args)).orderBy("logged_at")
    for entry in log_df.select(
        "logged_at", "operation", "ingested_date", "source", "added", "narrowed"
    ).collect():
        print(*entry, sep="\t")


def _create_serving_view(args: Namespace) -> None:
    """Create a serving view that is updated atomically on each table change."""
    enable_serving(get_raw_table(args))


def _rollback(args: Namespace) -> None:
    """Roll back the table's last load."""
    print(
        "undid the load of",
        maintenance.rollback_last_load(get_raw_table(args)).ingested_date,
    )


def _compact(args: Namespace) -> None:
    """Compact small files into larger ones."""
    for partition in maintenance.compact(get_raw_table(args), args.target_mib << 20):
        print("compacted", partition)


def _delete_rows(args: Namespace) -> None:
    """Delete the rows whose value in a column matches one of the listed keys."""
    table = get_raw_table(args)
    keys_df = filter_non_blank_lines(table.spark.read.text(args.keys)).toDF(args.column)
    for interval, deleted_count in sorted(erase_rows(table, keys_df).items()):
        print(interval, f"{deleted_count} rows erased", sep="\t")


def _list_expired_folders(args: Namespace) -> None:
    """List the data folders that are no longer needed."""
    for folder in maintenance.find_expired_folders(
        get_raw_table(args), args.undoable_loads, args.kept_versions
    ):
        print(folder)
