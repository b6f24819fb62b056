"""Structured Streaming versions of the ingestion jobs.

Each micro-batch stores only what it adds, as a committed version of its own,
and the current table is put together when it is read.  So nothing stored
before is rewritten, the result does not depend on arrival order or on where
micro-batches begin, and a replayed micro-batch replaces its own version: with
the stream checkpoint this gives exactly-once results across restarts.
"""
