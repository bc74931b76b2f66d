"""Structured Streaming ingestion into the ledger and rate tables."""
