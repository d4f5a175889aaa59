"""Incremental and streaming maintenance of the visit and kinship results.

Structured Streaming reads arriving files and hands each micro-batch to
``foreachBatch``; the batch is merged into tables kept by :class:`SnapshotStore`.
Spark's streaming checkpoint remembers which files were read, and the store's
commit log remembers which batches were merged, so a stop and restart neither
loses nor repeats a line.
"""
