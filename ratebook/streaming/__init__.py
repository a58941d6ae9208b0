"""Structured Streaming ingest jobs with checkpointed, exactly-once sinks."""
