"""Readers, validating ingest jobs and merges of the input tables."""
