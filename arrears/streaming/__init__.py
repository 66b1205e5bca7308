"""Structured Streaming jobs that incrementally update scores, labels, features and reports."""
