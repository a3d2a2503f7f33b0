"""Data quality checks and cleansing for the source tables, which enforce no constraints."""
