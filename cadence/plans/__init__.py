"""Builders of star-schema, lookup and report tables, and the end-to-end load jobs."""
