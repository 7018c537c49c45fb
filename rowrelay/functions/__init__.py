"""Column expressions and their supporting per-batch helpers."""
