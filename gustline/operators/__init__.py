"""Batch transformations, grouped by the data they work on."""
