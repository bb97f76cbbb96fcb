"""Duplicate detection for text corpora."""
