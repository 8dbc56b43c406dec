"""Operators for preparing language-model training data: filtering, near-duplicates, mixing, sharding, formatting and packing."""
