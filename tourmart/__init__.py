"""Message ingest, reports and analytics for a tourism marketplace, on Apache Spark."""

__version__ = "0.1.0"
