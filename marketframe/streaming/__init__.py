"""Structured Streaming forms of the stateful jobs.

Each stream is checkpointed under the session's checkpoint root and writes
through ``foreachBatch`` with idempotent writes keyed by the batch id, so a
replayed micro-batch or a restart leaves the same result.
"""
