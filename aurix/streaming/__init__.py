"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped query
resumes where it stopped; sinks are either Spark's exactly-once file sink or
``foreachBatch`` writers that overwrite a partition named by the batch id, so
a replayed micro-batch replaces its own output instead of duplicating it.
"""
