"""Structured Streaming jobs over the raw zone: continuous ingestion and running reports."""
