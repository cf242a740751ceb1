"""Checkpointed file ingestion with Structured Streaming."""
