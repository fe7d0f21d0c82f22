"""Incremental loads based on file arrival time: append only new files, or replay scheduler runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.jobs.landing_watch import successful_runs
from quayside.jobs.table_load import PendingBatch, LoadReport, load_pending_batches
from quayside.operators.inference import infer_schemas, parse_lines, build_string_schema
from quayside.sources.landing import in_interval
from quayside.sources.readers import Batch
from quayside.sources.records import split_text_lines
from quayside.tables import INGESTED_DATE, Lakehouse, Table

LOAD_NO = "load_no"


def append_new_files(
    lakehouse: Lakehouse, dataset: str, files_df: DataFrame, fields: Sequence[str]
) -> Table:
    """Append the JSON files that have not been loaded yet, with each record's source file and line number.

    Loaded object keys are tracked in a ledger table and excluded with an anti join, so there is no limit on their
    number. The load number is bookmarked last, which makes retries idempotent: an interrupted load reruns under
    the same number and overwrites its earlier output.
    """
    table = lakehouse.raw(dataset, LOAD_NO)
    ledger = lakehouse.table("raw", f"{dataset}_loaded_files", LOAD_NO)
    ledger.recover()
    last_load_no = int(ledger.bookmarks().get("last_load", 0))
    load_no = F.lit(last_load_no + 1).alias(LOAD_NO)

    unprocessed_df = files_df.select("object_key", "modified_at")
    if last_load_no:
        unprocessed_df = unprocessed_df.join(
            ledger.read().filter(F.col(LOAD_NO) <= last_load_no),
            "object_key",
            "left_anti",
        )
    staged_keys = ledger.stage(unprocessed_df.select("*", load_no))

    new_keys_df = ledger.read_staged(staged_keys)
    # Unlike the join, this filter is pushed down to the scan, so the contents of older files aren't read again.
    (min_modified_micros,) = new_keys_df.agg(
        F.unix_micros(F.min("modified_at"))
    ).first()
    recent_files_df = files_df.filter(
        F.col("modified_at")
        >= F.timestamp_micros(F.lit(min_modified_micros).cast("long"))
    )
    new_files_df = recent_files_df.join(new_keys_df, "object_key", "left_semi")
    lineage_columns = [
        F.col("object_key").alias("source_key"),
        "line_no",
        F.col("data_interval").alias(INGESTED_DATE),
        load_no,
    ]
    records_df = parse_lines(
        split_text_lines(new_files_df), build_string_schema(*fields), *lineage_columns
    )
    table.publish(table.stage(records_df), clearing={LOAD_NO: [last_load_no + 1]})
    ledger.publish(staged_keys, clearing={LOAD_NO: [last_load_no + 1]})
    ledger.set_bookmarks(last_load=last_load_no + 1)
    return table


def replay_runs(
    table: Table, files_df: DataFrame, runs_df: DataFrame
) -> dict[int, LoadReport]:
    """Replay successful scheduler runs in order, each on the JSON files that had landed by its trigger time.

    Returns the load reports keyed by run ID. The schemas for all runs are inferred in a single pass over the files.
    """
    runs_df = successful_runs(runs_df).select(
        "run_id", "data_interval", F.unix_micros("triggered_at").alias("trigger")
    )
    run_files_df = files_df.join(runs_df, "data_interval").filter(
        F.unix_micros("modified_at") <= F.col("trigger")
    )
    schemas = infer_schemas(split_text_lines(run_files_df), "run_id")

    def open_batch(run_id: int, interval: str, trigger_micros: int) -> Batch | None:
        if (run_id,) not in schemas:
            return None
        landed_files_df = files_df.filter(
            in_interval(interval)
            & (F.col("modified_at") <= F.timestamp_micros(F.lit(trigger_micros)))
        )
        return Batch.of_json(
            schemas[run_id,], partial(parse_lines, split_text_lines(landed_files_df))
        )

    # Safe to collect: each run is a separate load, so there is only one row per job to start.
    ordered_runs = runs_df.orderBy("trigger", "run_id").collect()
    pending_batches = [
        PendingBatch(run.data_interval, partial(open_batch, *run), f"run {run.run_id}")
        for run in ordered_runs
    ]
    return {
        run.run_id: report
        for run, report in zip(
            ordered_runs, load_pending_batches(table, pending_batches), strict=True
        )
    }
