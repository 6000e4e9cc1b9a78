"""Structured Streaming jobs: landing-file ingestion, streaming silver and gold."""
