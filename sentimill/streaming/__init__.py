"""Structured Streaming jobs: scoring the review topic, publishing page reviews,
and maintaining the keyed result table, all with checkpointed, idempotent sinks."""
