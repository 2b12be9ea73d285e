"""Structured Streaming jobs that incrementally update datasets and counts as input arrives."""
