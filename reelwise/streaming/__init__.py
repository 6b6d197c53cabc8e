"""Structured Streaming jobs.

Each job stores its checkpoint and tables in ``output`` and resumes from the checkpoint when restarted
with the same folder. Writes are idempotent: each micro-batch is committed under its own version, so a
batch replayed after a failure is not applied twice.

Jobs that deduplicate redeliveries keep every ID in state indefinitely, so late rows are never dropped.
With a ``max_delay`` watermark such as ``"3 days"``, they evict older IDs and drop rows that exceed the delay.
"""
