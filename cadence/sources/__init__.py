"""Readers for the landed tables and the raw catalog, log and CSV files, and staging loads."""
