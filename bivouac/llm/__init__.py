"""Operators for preparing language-model training data: search, deduplication, scoring, packing."""
