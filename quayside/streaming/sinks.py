"""Streaming sinks that write to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import to_utc_date
from quayside.operators.merge import merge_into
from quayside.session import persisted, clone_session
from quayside.tables import INGESTED_DATE, Lakehouse
from quayside.tables.appends import append_batch
from quayside.tables.lakehouse import table_name

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

_MIN_STATE_PARTITIONS = 16


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Clone the session for streaming reads, tuned for large state and many small files.

    Settings that the caller has already configured take precedence.
    """
    num_cores = spark.sparkContext.defaultParallelism
    default_conf = {
        # AQE cannot resize a stateful shuffle, and each shuffle partition keeps a state store open.
        "spark.sql.shuffle.partitions": str(max(num_cores, _MIN_STATE_PARTITIONS)),
        # Keep state on disk instead of the JVM heap, and checkpoint only each batch's changes.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # The exact state row count is only used for metrics and costs a lookup before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Cap listing parallelism: by default, the file source looks up each new file in a separate task.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
    }
    return clone_session(
        spark,
        {name: spark.conf.get(name, value) for name, value in default_conf.items()},
    )


def for_each_batch(
    lakehouse: Lakehouse,
    name: str,
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch's new or updated rows and a unique batch name.

    Spark retries an uncommitted batch under the same name, so ``batch_fn`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, but the query ID changes too, so the combination stays unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_fn(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.trigger(**trigger).start(
        checkpointLocation=_checkpoint_location(lakehouse, name)
    )


def append_rows(
    lakehouse: Lakehouse,
    layer: str,
    name: str,
    stream_df: DataFrame,
    trigger: Trigger,
    *,
    rebalance: bool = False,
) -> StreamingQuery:
    """Append a fixed-schema stream to a table partitioned by ``ingested_date``, creating it up front if needed."""
    table = lakehouse.table(layer, name, INGESTED_DATE)
    table.recover()
    if not table.exists():
        table.publish(table.content_of(table.new_folder(), stream_df.schema))
    return for_each_batch(
        lakehouse,
        name,
        stream_df,
        partial(append_batch, table, rebalance=rebalance),
        trigger,
    )


def maintain_hourly_sums(
    lakehouse: Lakehouse,
    name: str,
    metrics_df: DataFrame,
    group_key: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Maintain running sums per ``hour_start`` and ``group_key`` of all other columns, which must be non-negative.

    There is no watermark, because it would drop late rows; state is one row per hour and key regardless of volume.
    Each batch upserts the changed sums into their month partitions. Sums never decrease, so the merge keeps the maximum.
    """
    table = lakehouse.analytics(name, "month")
    measures = [
        column
        for column in metrics_df.columns
        if column not in ("hour_start", group_key)
    ]
    sums_df = metrics_df.groupBy("hour_start", group_key).agg(
        *(F.sum(column).alias(column) for column in measures)
    )

    def get_max_sums(df: DataFrame) -> DataFrame:
        return df.groupBy("month", "hour_start", group_key).agg(
            *(F.max(column).alias(column) for column in measures)
        )

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        # The merge reads the batch twice, so persist it to avoid recomputing the aggregation.
        with persisted(batch_df):
            merge_into(table, batch_df, get_max_sums)

    with_month_df = sums_df.withColumn(
        "month", F.trunc(to_utc_date("hour_start"), "month")
    )
    return for_each_batch(lakehouse, name, with_month_df, upsert_batch, trigger)


def _checkpoint_location(lakehouse: Lakehouse, name: str) -> str:
    return f"{lakehouse.root}/_checkpoints/{table_name(name)}"
