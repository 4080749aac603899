"""Structured Streaming jobs: validation, deduplication, windowed counts,
incrementally maintained statistics and upserting sinks."""
