"""Structured Streaming jobs that incrementally update tables as files arrive.

These tables accept arbitrarily late data, so there are no watermarks. Per-key state lives in Spark's state store, and
each micro-batch appends the rows it changed as a new partition, so its cost does not grow with the table's history.
"""
