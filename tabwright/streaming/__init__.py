"""Structured Streaming jobs.

Each job is a ``StreamJob``: construct it with a directory, ``start`` it on a streaming DataFrame, and
``read`` its output. The jobs accept arbitrarily late data, so none of them drops rows by watermark.
State per station hour is kept in time-partitioned tables rather than in a state store, which would
grow without bound. Each micro-batch reads and rewrites only the partitions it affects.
"""
