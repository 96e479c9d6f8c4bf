"""Structured Streaming jobs that incrementally update tables as export files arrive.

Both exports deliver rows hours or days late, and late rows must not be dropped, so no watermark is safe. Without one,
Spark's state store would grow without bound. These jobs keep their state in their output tables instead: each
micro-batch reads and rewrites only the affected partitions, and commits them atomically with its batch ID.
"""
