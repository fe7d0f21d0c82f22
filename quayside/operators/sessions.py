"""Sessionization of events by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events_df: DataFrame, key: str, time_col: str, max_gap_seconds: int
) -> DataFrame:
    """Return one row per key and session with ``session_no``, ``session_start``, ``session_end`` and ``event_count``.

    A gap of more than ``max_gap_seconds`` ends a session. Such a gap cannot occur within a time bucket of that
    length, so events are first aggregated to one row per key and bucket. Each key's window then scales with the time
    range of the data rather than the event count, even for an account that has a third of all events.
    """
    max_gap_micros = max_gap_seconds * 1_000_000
    buckets_df = events_df.groupBy(
        key, F.floor(F.unix_micros(time_col) / max_gap_micros).alias("slot")
    ).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        F.count("*").alias("events"),
    )
    window = Window.partitionBy(key).orderBy("slot")
    gap_micros = F.unix_micros("first") - F.unix_micros(F.lag("last").over(window))
    return (
        buckets_df.withColumn(
            "starts_session", F.coalesce(gap_micros > max_gap_micros, F.lit(True))
        )
        .withColumn("session_no", F.count_if("starts_session").over(window).cast("int"))
        .groupBy(key, "session_no")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("events").alias("event_count"),
        )
    )
