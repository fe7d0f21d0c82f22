"""Structured Streaming equivalents of the batch jobs.

Each job starts a query and returns it. With the default trigger, the query processes all available data and stops.
On restart, it resumes from its checkpoint under ``<lakehouse>/_checkpoints/``.
"""
