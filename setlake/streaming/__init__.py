"""Structured Streaming jobs that keep tables up to date as files land.

The feeds deliver duplicates and rows that are days late, and no job may drop or duplicate a row, so no
watermark would be safe. Instead of keeping every key in Spark's state store indefinitely, the jobs use
their persisted tables as state and read only the partitions affected by each batch.
"""
