"""Structured Streaming jobs that keep clean events, features and predictions current."""
