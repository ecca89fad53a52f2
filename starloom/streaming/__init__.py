"""Structured Streaming jobs: bronze ingestion and continuous dimension loads."""
