"""Sinks for safely loading Parquet and database tables, and for exporting files."""
