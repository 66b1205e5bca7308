"""Feature sets for card accounts, loans and applications."""
