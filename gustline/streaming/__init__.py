"""Structured Streaming jobs, and the batch computation of what they emit."""
