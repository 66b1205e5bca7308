"""Batch jobs.

A job is a function that takes a SparkSession and the input table directory and returns its main
result. Jobs that also write files take an ``output`` directory, which defaults to a new one under
the cluster's ``spark.checkpoint.dir``. Each package's ``sql`` module provides DuckDB reference
queries to validate the job results independently.
"""
