"""Filters that identify pages and documents to exclude from training data."""
