"""Continuous ingestion of sale-line extracts with Structured Streaming."""
