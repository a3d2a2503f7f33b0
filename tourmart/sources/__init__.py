"""Data sources and sinks: input tables, published outputs, databases and scratch storage."""
