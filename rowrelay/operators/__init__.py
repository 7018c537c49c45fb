"""Batch transformations from DataFrames to DataFrames; the streaming jobs reuse them per micro-batch."""
