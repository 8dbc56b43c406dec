"""Operators over a Tables bundle: reports, lookups, checks and ordered changes."""
