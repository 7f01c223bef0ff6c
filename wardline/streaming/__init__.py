"""Structured Streaming jobs: continuous landing, volume monitoring, curated upserts.

Every job keeps its progress in a checkpoint folder, so a stopped query
restarted on the same folder resumes where it left off. Sinks are written
per micro-batch through ``foreachBatch`` in a way that makes a replayed
micro-batch harmless, which turns Spark's at-least-once sink calls into
exactly-once results.
"""
