"""Naive reference implementations and synthetic data for verifying the library's results."""
