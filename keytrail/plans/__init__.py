"""Composite jobs: feature tables, training, blending and scoring."""
