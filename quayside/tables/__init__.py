"""Parquet tables in the Spark catalog whose partitions are replaced by switching their locations to new folders."""

from quayside.tables.catalog import partition_values
from quayside.tables.lakehouse import INGESTED_DATE, Lakehouse
from quayside.tables.table import Content, Table

__all__ = ["INGESTED_DATE", "Content", "Lakehouse", "Table", "partition_values"]
