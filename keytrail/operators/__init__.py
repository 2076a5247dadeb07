"""Distributed operators over keystroke events, essays and predictions."""
