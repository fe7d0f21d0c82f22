"""Quayside ingests landed files into raw lakehouse tables by interval and builds downstream tables from them."""

from quayside.errors import BatchRejected, Outcome, TableConflict, UnknownInterval
from quayside.jobs.curation import curate
from quayside.jobs.table_load import FeedRules, LoadReport, load_table
from quayside.session import build_session
from quayside.tables import Lakehouse, Table

__all__ = [
    "BatchRejected",
    "FeedRules",
    "Lakehouse",
    "LoadReport",
    "Outcome",
    "Table",
    "TableConflict",
    "UnknownInterval",
    "build_session",
    "curate",
    "load_table",
]
