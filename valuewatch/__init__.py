"""Spark jobs that predict home prices from registry trades and monitor the pricing model in production."""

__version__ = "0.1.0"
