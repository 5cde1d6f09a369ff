"""Structured Streaming jobs: keyed upsert, hourly counts, deduplicated append, folder
arrivals and JSON landing conversion."""
