"""Flatten the nested order feed into order and order line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import join_lookup
from quayside.session import checkpoint, run_concurrently
from quayside.tables import Lakehouse, Table


def get_latest_order_records(orders: DataFrame) -> DataFrame:
    """Return the distinct rows from each order's latest interval. Conflicting rows in that interval are all kept."""
    orders_with_id = orders.filter(F.col("order_id").isNotNull())
    latest_intervals = orders_with_id.groupBy("order_id").agg(
        F.max("data_interval").alias("data_interval")
    )
    return (
        join_lookup(
            orders_with_id, latest_intervals, ["order_id", "data_interval"], "left_semi"
        )
        .select(orders.columns)
        .distinct()
    )


def build_order_tables(lakehouse: Lakehouse, orders: DataFrame) -> tuple[Table, Table]:
    """Write ``orders`` and ``order_lines``. An order without lines gets one null line so that it is not dropped.

    The join key is ``delivery_id``, a hash of the source row, because one order id can have several rows.
    """
    hash_input = F.struct(*orders.columns).withField(
        "ordered_at", F.unix_micros("ordered_at")
    )
    latest_orders = checkpoint(
        get_latest_order_records(orders).withColumn(
            "delivery_id", F.md5(F.to_json(hash_input))
        )
    )
    headers = latest_orders.select(
        "delivery_id",
        "order_id",
        "user_id",
        "ordered_at",
        "amount",
        F.col("shipping.service").alias("shipping_service"),
        F.col("shipping.fee").alias("shipping_fee"),
        "data_interval",
    )
    lines = latest_orders.select(
        "*", F.posexplode_outer("order_lines").alias("position", "line")
    ).select(
        "delivery_id",
        "order_id",
        "user_id",
        "ordered_at",
        (F.col("position") + 1).alias("line_no"),
        "line.*",
        (F.col("line.quantity") * F.col("line.unit_price"))
        .cast("decimal(21,2)")
        .alias("line_amount"),
    )
    order_table = lakehouse.transactions("orders")
    line_table = lakehouse.transactions("order_lines")
    run_concurrently(
        lakehouse.spark,
        lambda: order_table.overwrite(headers),
        lambda: line_table.overwrite(lines),
    )
    return order_table, line_table
