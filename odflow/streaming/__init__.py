"""Structured Streaming versions of the O&D jobs.

Every stream keeps its progress in a checkpoint folder, so a restarted query
resumes from the last committed micro-batch.  Sinks are either Spark's
exactly-once file sink or a ``foreachBatch`` writer that is idempotent per
batch id, so a batch replayed after a failure rewrites the same files.
"""
