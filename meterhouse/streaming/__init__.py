"""Structured Streaming jobs.

Each job takes a streaming DataFrame from any source and keeps a table up to date. Checkpoints are
stored in the warehouse, so a restarted job resumes where it stopped, and batch writes are
idempotent. No job uses a watermark, so late trips are always counted. Spark's state store holds
only aggregates; per-record state is kept in tables.
"""
