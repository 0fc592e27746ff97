"""Structured Streaming versions of the incremental jobs.

Both jobs use ``foreachBatch`` with sinks that are idempotent per micro-batch id, so a
batch replayed after a failure (the checkpoint records progress only after the batch
commits) neither loses nor repeats rows.
"""
