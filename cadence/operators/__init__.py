"""Relational building blocks: filters, song matching, merges, quality checks and sinks."""
