"""Standalone ingestion steps for debugging a message producer or previewing part of a merge."""
