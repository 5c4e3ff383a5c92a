"""Structured Streaming jobs that read from the landing directory or the load log.

Late-arriving rows are always processed, so no watermark could evict entries from Spark's state
store. Each stream keeps its state in a table instead. A micro-batch reads only the dates and
account buckets it affects, rows are deduplicated before any shuffle, and the checkpoint tracks only
which files have been read.
"""
