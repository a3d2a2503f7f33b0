"""Ingestion of the raw message log into the six stored tables, with views of intermediate steps."""
