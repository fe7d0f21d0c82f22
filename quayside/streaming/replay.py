"""Replay exported rows or archived files through a streaming job, stopping and restarting it partway through."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.sources.landing import LANDING_AREA, unpack_files
from quayside.streaming.sinks import create_streaming_session
from quayside.tables import Lakehouse


def replay_rows(
    df: DataFrame,
    in_first_batch: Column,
    job: Callable[[Lakehouse, DataFrame], StreamingQuery],
) -> Lakehouse:
    """Run ``job`` in a scratch lakehouse on the rows matching ``in_first_batch``, then restart it on the rest."""
    lakehouse = Lakehouse.scratch(df.sparkSession)
    input_path = f"{lakehouse.root}/inbox"
    reader = create_streaming_session(df.sparkSession).readStream.schema(df.schema)
    for batch_df in _split_replay_batches(df, in_first_batch):
        batch_df.write.parquet(input_path, mode="append")
        job(lakehouse, reader.parquet(input_path)).awaitTermination()
    return lakehouse


def replay_files(
    archive_df: DataFrame,
    in_first_batch: Column,
    job: Callable[[Lakehouse, str], StreamingQuery],
) -> Lakehouse:
    """Like :func:`replay_rows`, but unpack archived files into a landing root that ``job`` monitors."""
    lakehouse = Lakehouse.scratch(archive_df.sparkSession)
    for batch_df in _split_replay_batches(archive_df, in_first_batch):
        unpack_files(batch_df, lakehouse.root)
        job(lakehouse, f"{lakehouse.root}/{LANDING_AREA}").awaitTermination()
    return lakehouse


def _split_replay_batches(df: DataFrame, in_first_batch: Column) -> list[DataFrame]:
    return [df.filter(in_first_batch), df.filter(~in_first_batch.eqNullSafe(True))]
