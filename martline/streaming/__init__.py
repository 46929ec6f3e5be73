"""Structured Streaming jobs: raw ingest, validation routing, running store totals, current-state upsert.

Every job keeps its progress in a checkpoint folder and writes so that a
replayed micro-batch changes nothing: file sinks are exactly-once, and
``foreachBatch`` writers overwrite the partition of their own batch id or
recompute what they write from durable tables.
"""
