"""Spark ML pieces of the gap model: split, forest pipeline, scoring and metrics."""
