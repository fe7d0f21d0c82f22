"""Streaming upserts that keep the product catalog current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.jobs.products import ATTRIBUTE_COLUMNS, TIEBREAK_COLUMNS
from quayside.operators.merge import max_per_key, merge_into
from quayside.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, for_each_batch
from quayside.tables import Lakehouse

LATEST_PRODUCTS_TABLE = "latest_products"


def upsert_products(
    lakehouse: Lakehouse,
    catalog_rows: DataFrame,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert each product's record from its latest snapshot.

    Ties are broken deterministically, so arrival order and duplicates do not affect the result.
    """
    table = lakehouse.transactions(LATEST_PRODUCTS_TABLE, "data_interval")

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_df = max_per_key(df, "product_id", "data_interval", *TIEBREAK_COLUMNS)
        return latest_df.select("product_id", *ATTRIBUTE_COLUMNS, "data_interval")

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        merge_into(table, batch_df, get_latest_records, moving_key="product_id")

    valid_df = catalog_rows.filter(F.col("product_id").isNotNull())
    return for_each_batch(
        lakehouse, LATEST_PRODUCTS_TABLE, valid_df, upsert_batch, trigger
    )
