"""Helpers that run inside Spark's Python tasks, on one bounded Arrow batch at a time."""
