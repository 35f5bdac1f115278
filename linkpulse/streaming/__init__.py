"""Structured Streaming versions of the jobs.

Every job reads feeds as streams (file folders here, Kafka in production),
keeps its state in Spark's checkpointed state store, and writes each
micro-batch idempotently: output folders are keyed by batch id, so a batch
replayed after a failure replaces its own output instead of adding to it.
"""
