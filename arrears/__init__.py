"""Loan-default modelling on Spark: profiling, features, tree models, evaluation, explanation."""

__version__ = "0.1.0"
