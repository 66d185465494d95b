"""Structured Streaming variants of the layers.

Raw files are read as a file stream; every sink is a ``foreachBatch`` that
writes idempotently (a replayed micro-batch rewrites the same partitions),
so together with the source's committed offsets each file's lines take
effect exactly once across stops and restarts.
"""
