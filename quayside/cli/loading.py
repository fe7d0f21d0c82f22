"""Commands that bring data in: from landed files into raw tables, and from there into the layers above."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from quayside.cli.arguments import (
    add_command,
    lakehouse_of,
    positive,
    session,
    table_of,
    takes_lakehouse,
    takes_landing_root,
    takes_rules,
    takes_table,
)
from quayside.jobs.curation import STEPS, curate
from quayside.jobs.interval_load import (
    PARALLEL_TABLES,
    IntervalRun,
    backfill,
    catch_up,
    run_interval,
)
from quayside.jobs.table_load import NO_RULES, LoadReport, load_table
from quayside.sources import synthetic
from quayside.sources.feeds import DEFAULT_INTERVAL
from quayside.streaming.landing import stream_csv_files, stream_json_files
from quayside.streaming.sinks import UNTIL_CAUGHT_UP


def add_commands(commands: Action) -> None:
    run = add_command(commands, "run-interval", _run_interval, _takes_tree)
    run.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="default: %(default)s"
    )
    add_command(commands, "backfill", _backfill, _takes_tree)
    add_command(commands, "catch-up", _catch_up, _takes_tree)

    load = add_command(commands, "load-table", _load_table, takes_table, takes_rules)
    load.add_argument("--landing-path", required=True)
    load.add_argument("--ingested-date", required=True)
    load.add_argument("--source-format", required=True, help="json, csv or parquet")
    load.add_argument("--schema", help="columns as DDL, in place of inference")
    load.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="reader option",
    )

    stream = add_command(commands, "stream", _stream, takes_table, takes_landing_root)
    read_as = stream.add_mutually_exclusive_group(required=True)
    read_as.add_argument(
        "--json", nargs="+", metavar="FIELD", help="read these fields from JSON lines"
    )
    read_as.add_argument(
        "--csv", action="store_true", help="read each file by its own header"
    )
    stream.add_argument(
        "--every", help="keep running and look for files so often, such as '1 minute'"
    )

    upwards = add_command(commands, "curate", _curate, takes_lakehouse)
    upwards.add_argument(
        "--intervals", nargs="+", type=date.fromisoformat, required=True, metavar="DAY"
    )
    upwards.add_argument(
        "--steps", nargs="+", choices=STEPS, default=STEPS, help="default: all"
    )

    generate = add_command(commands, "generate", _generate, takes_landing_root)
    generate.add_argument(
        "--records", type=positive, default=synthetic.RECORDS, help="per batch"
    )
    generate.add_argument(
        "--records-per-file", type=positive, help="for the JSON batches"
    )
    generate.add_argument("--seed", type=int, default=synthetic.SEED)


def _run_interval(args: Namespace) -> bool:
    """Load every dataset that landed for an interval."""
    return _print_runs(
        [
            run_interval(
                lakehouse_of(args),
                args.landing_root,
                args.interval,
                **_run_settings(args),
            )
        ]
    )


def _backfill(args: Namespace) -> bool:
    """Load every landed interval, oldest first."""
    return _print_runs(
        backfill(lakehouse_of(args), args.landing_root, **_run_settings(args))
    )


def _catch_up(args: Namespace) -> bool:
    """Load the batches that are new, or whose files have changed since their last load."""
    return _print_runs(
        catch_up(lakehouse_of(args), args.landing_root, **_run_settings(args))
    )


def _load_table(args: Namespace) -> None:
    """Load one folder as one partition."""
    rules = args.rules.get(args.table, NO_RULES)
    rules = replace(
        rules,
        schema=args.schema or rules.schema,
        options={**rules.options, **dict(args.option)},
    )
    report = load_table(
        table_of(args),
        args.landing_path,
        args.ingested_date,
        args.source_format,
        rules=rules,
    )
    _print_load(args.table, report)


def _stream(args: Namespace) -> None:
    """Append each of a dataset's files once, going on from where the last call stopped."""
    source = (lakehouse_of(args), args.landing_root, args.table)
    trigger = {"processingTime": args.every} if args.every else UNTIL_CAUGHT_UP
    query = (
        stream_csv_files(*source, trigger)
        if args.csv
        else stream_json_files(*source, args.json, trigger)
    )
    query.awaitTermination()


def _curate(args: Namespace) -> None:
    """Carry newly loaded intervals into the transactions and analytics tables."""
    curate(lakehouse_of(args), args.intervals, args.steps)


def _generate(args: Namespace) -> None:
    """Land two intervals of made-up feeds."""
    synthetic.land_sample_feeds(
        session(),
        args.landing_root,
        args.records,
        json_records_per_file=args.records_per_file,
        seed=args.seed,
    )


def _takes_tree(parser: ArgumentParser) -> None:
    takes_lakehouse(parser)
    takes_landing_root(parser)
    takes_rules(parser)
    parser.add_argument(
        "--parallel-tables",
        type=positive,
        default=PARALLEL_TABLES,
        help="default: %(default)s",
    )


def _run_settings(args: Namespace) -> dict[str, Any]:
    return {"rules": args.rules, "parallel_tables": args.parallel_tables}


def _print_runs(runs: Sequence[IntervalRun]) -> bool:
    for run in runs:
        for dataset, report in run.loads.items():
            _print_load(dataset.name, report)
    return any(run.failed for run in runs)


def _print_load(dataset: str, report: LoadReport) -> None:
    note = (
        report.cause
        or f"{report.partition_rows} rows, added {list(report.added)}, filled {list(report.backfilled)}"
    )
    if report.narrowed:
        note += f", narrowed {list(report.narrowed)}"
    print(report.ingested_date, dataset, report.outcome, note, sep="\t")
