"""Utilities for reading tables and files and writing results."""
