"""Structured Streaming versions of the silver ingest, hourly gold, re-send
merge and batch profile, each keeping its progress in a checkpoint."""
