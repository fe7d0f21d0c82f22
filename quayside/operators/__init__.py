"""Reusable, feed-agnostic transformations on DataFrames and schemas."""
