"""Structured Streaming jobs.

These jobs use no watermarks because late data must never be dropped. Each publishes its results
exactly once per micro-batch and resumes from its checkpoint. ``jobs.py`` runs them over archived
logs, and ``sql/`` holds the DuckDB reference queries that tests use to check their final results.
"""
