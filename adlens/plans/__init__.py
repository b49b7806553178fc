"""Batch jobs taking paths, and named queries over a folder of tables."""
