"""Operators for preparing text corpora: filtering, near-duplicates, extraction, mixing."""
