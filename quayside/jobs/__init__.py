"""Schedulable data jobs. They take DataFrames, tables and paths, and are independent of the storage layout."""
