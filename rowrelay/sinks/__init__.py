"""Idempotent micro-batch sinks for Parquet tables, SQL databases and document collections."""
