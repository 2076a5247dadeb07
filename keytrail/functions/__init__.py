"""Column expressions: vocabularies, text measures and list statistics."""
