"""Jobs that process the loan book."""
