"""Explainability for tree ensembles: feature importances and exact Shapley values."""
