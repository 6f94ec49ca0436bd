"""Structured Streaming jobs over the multiplexed record stream.

All of them are micro-batch queries with a stable checkpoint.  Those that
maintain tables use ``foreachBatch`` and write idempotently by batch id, so
a replayed batch (after a failure or a restart) changes nothing.
"""
