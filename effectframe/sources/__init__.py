"""Readers and writers for input tables, CSV files and the job output store."""
