"""Batch jobs for card accounts and their source files."""
