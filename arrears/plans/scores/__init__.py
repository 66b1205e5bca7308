"""Jobs that process the model score log."""
